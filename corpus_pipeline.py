"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, data folder) that returns a DataFrame. It is
written as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``; the last returns the encoded corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.lines import remove_repeated_lines
from tillroll.llm.mixing import repeat_to_targets
from tillroll.llm.quality import keep_good
from tillroll.llm.sentencepiece_fst import default_model_path, encode, load_model
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.tables import read_table
from tillroll.storage import state_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and count the characters anew."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin the sources to their target weights."""
    return repeat_to_targets(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write every text as SentencePiece ids."""
    return encode(docs, load_model(default_model_path())).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("SimHash near-dedup", near_duplicates),
    ("source mixing", mix),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is kept in a new folder beside the checkpoints."""
    folder = state_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
