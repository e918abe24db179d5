"""Where the pipeline keeps what it writes: named tables and checkpoints.

Both roots come from the session so that a cluster points them at shared
storage: tables go under ``tillroll.warehouse.dir`` (default
``spark.sql.warehouse.dir``), checkpoints under ``spark.checkpoint.dir``.
Only a local session with no checkpoint folder gets a fresh one of its own.

Every version of a table has its own folder. The catalog name moves to a new version
once that is complete, so a failed write leaves the table as it was, and a query that
is still reading an earlier version keeps its files.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "tillroll.warehouse.dir"
SCHEMA_PREFIX_CONF = "tillroll.schema.prefix"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if the session has none.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local
    session without one gets a new folder under the system temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps must see one fixed evaluation of a plan, e.g. a
    sampled range partitioning, and to survive the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in a new folder beside the checkpoints, and read from there.

    Like a checkpoint, but compressed, and later plans read only the columns they need.
    """
    path = state_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the written tables and extracts."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def source_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, so outputs of different inputs never mix."""
    located = data_dir if urlparse(data_dir).scheme else os.path.abspath(data_dir)
    return hashlib.sha1(located.encode()).hexdigest()[:12]


def schema_name(spark: SparkSession, data_dir: str, layer: str) -> str:
    """Catalog schema of ``layer``: ``<prefix>_<layer>``.

    The prefix is ``tillroll.schema.prefix``; without it, each input folder gets its own.
    """
    prefix = spark.conf.get(SCHEMA_PREFIX_CONF, None) or f"tillroll_{source_tag(data_dir)}"
    return f"{prefix}_{layer}"


def new_version_path(spark: SparkSession, schema: str, table: str) -> str:
    """A new folder for the next version of ``schema.table``."""
    return os.path.join(warehouse_root(spark), schema, table, uuid.uuid4().hex)


def name_version(spark: SparkSession, path: str, schema: str, table: str) -> DataFrame:
    """Let ``schema.table`` name the complete Parquet table at ``path``, and read that."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{table}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A folder for streaming progress and state under the checkpoint root."""
    return os.path.join(checkpoint_dir(spark), "tillroll", *parts)


def publish_table(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Write ``df`` as the new content of ``schema.table`` and read it back."""
    spark = df.sparkSession
    path = new_version_path(spark, schema, table)
    df.write.parquet(path)
    return name_version(spark, path, schema, table)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller wrote itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
