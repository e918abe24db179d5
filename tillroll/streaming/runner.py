"""Running the live-feed views with Structured Streaming.

The feed (``line_events``) is read as a file stream. Every micro-batch goes
through ``foreachBatch``:

1. the batch is reduced to one row per event id (its earliest delivery);
2. rows whose event id the view's event store already holds are dropped,
   the rest are appended to the store (partitioned like the result);
3. the result partitions the batch touches are recomputed from the store
   and replaced (dynamic partition overwrite), all others stay as they are.

Files are taken in the order they land (modification time), which for the
feed is arrival order, so an event's earliest delivery is stored first.
Progress (which files were processed) lives in the query's checkpoint. A
batch replayed after a failure finds its events already stored and only
recomputes the same partitions again, so restarts neither lose nor double
count an event, and late events are always folded in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import clock_seconds, from_clock_seconds, hour_start
from tillroll.plans.merge import distinct_events
from tillroll.schemas import LINE_EVENT_SCHEMA, RAW_COLUMNS
from tillroll.storage import source_tag, state_path
from tillroll.streaming import views

STATE_VERSION = "v1"

EVENT_COLUMNS = ("event_id", "first_arrived_at", *RAW_COLUMNS)


@dataclass
class FeedView:
    """How one view stores feed rows and computes its result.

    ``prepare`` turns de-duplicated events into the rows to store (adding
    ``part``); ``compute`` turns stored rows into result rows with ``part``;
    ``store_parts`` lists the store partitions a result partition needs.
    ``part_by_arrival`` says that ``part`` depends on when an event was delivered, so
    that a second delivery may belong elsewhere: the ids of the whole store are checked.
    """

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame] | None
    part_type: T.DataType
    store_parts: Callable[[list], list] = field(default=lambda parts: list(parts))
    result_parts: Callable[[DataFrame], DataFrame] | None = None
    part_by_arrival: bool = False


STATE_DIR_CONF = "tillroll.stream.state.dir"


def view_root(spark: SparkSession, name: str, source: str) -> str:
    """Where a view keeps its checkpoint, event store and result.

    With ``tillroll.stream.state.dir`` set, the folder is stable per view and
    source, so a restarted job resumes where it stopped. Otherwise each run
    gets a new folder under the checkpoint root and starts from the beginning.
    """
    stable = spark.conf.get(STATE_DIR_CONF, None)
    if stable:
        return os.path.join(stable.rstrip("/"), STATE_VERSION, name, source_tag(source))
    return state_path(spark, "streams", STATE_VERSION, name, f"run-{uuid.uuid4().hex}")


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with an explicit schema.

    ``source`` is a folder of Parquet files, or one Parquet file (then its folder
    is watched for that file name only).
    """
    reader = spark.readStream.schema(LINE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Asked of the file system that holds it, which need not be this machine's.
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


class ViewRunner:
    """Runs one view over one feed source with state under the checkpoint root."""

    def __init__(self, spark: SparkSession, view: FeedView, source: str, root: str | None = None):
        self.spark = spark
        self.view = view
        self.source = source
        self.root = root or view_root(spark, view.name, source)
        self.store = os.path.join(self.root, "store")
        self.result = os.path.join(self.root, "result")
        self.checkpoint = os.path.join(self.root, "checkpoint")

    def _empty_events(self) -> DataFrame:
        empty = self.spark.createDataFrame([], LINE_EVENT_SCHEMA)
        return self.view.prepare(distinct_events(empty))

    def store_schema(self) -> T.StructType:
        """Schema of the event store (from analysing the plan; runs no job)."""
        if not hasattr(self, "_store_schema"):
            self._store_schema = self._empty_events().schema
        return self._store_schema

    def result_schema(self) -> T.StructType:
        """Schema of the result (from analysing the plan; runs no job)."""
        if not hasattr(self, "_result_schema"):
            self._result_schema = self.view.compute(self._empty_events()).schema
        return self._result_schema

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _ensure_tables(self) -> None:
        """Create the empty store and result tables if they do not exist yet."""
        tables = [(self.store, self.store_schema())]
        if self.view.compute is not None:
            tables.append((self.result, self.result_schema()))
        for path, schema in tables:
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("part").parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.view.prepare(distinct_events(batch)).persist()
        try:
            self._apply(rows)
        finally:
            rows.unpersist()

    def _apply(self, rows: DataFrame) -> None:
        stored = self._read(self.store, self.store_schema())
        if not self.view.part_by_arrival:
            # Every delivery of a line repeats its values, so earlier copies can only sit in
            # the partitions this batch writes to: only those are read (partition pruning).
            batch_parts = [r.part for r in rows.select("part").distinct().collect()]
            known = [p for p in batch_parts if p is not None]
            in_parts = F.col("part").isin(known) if known else F.lit(False)
            if len(known) < len(batch_parts):
                in_parts = in_parts | F.col("part").isNull()
            stored = stored.filter(in_parts)
        # The ids of this batch that are stored already. Spark broadcasts the batch's ids if they are few.
        seen = stored.select("event_id").join(rows.select("event_id"), "event_id", "left_semi")
        new = rows.join(seen, "event_id", "left_anti")
        # Few files for each partition; a large one is split among tasks.
        new.hint("rebalance", F.col("part")).write.mode("append").partitionBy("part").parquet(self.store)
        if self.view.compute is None:
            return
        touched = rows if self.view.result_parts is None else self.view.result_parts(rows)
        parts = [r.part for r in touched.select("part").distinct().collect() if r.part is not None]
        if not parts:
            return
        needed = self.view.store_parts(parts)
        events = self._read(self.store, self.store_schema()).filter(F.col("part").isin(needed))
        out = self.view.compute(events).filter(F.col("part").isin(parts)).hint("rebalance", F.col("part"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part")
            .parquet(self.result)
        )

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file available now, then stop (resumes from the checkpoint next time)."""
        self._ensure_tables()
        query = (
            feed_stream(self.spark, self.source, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def events(self) -> DataFrame:
        """The view's stored feed rows."""
        return self._read(self.store, self.store_schema())

    def results(self) -> DataFrame:
        """The view's current result."""
        return self._read(self.result, self.result_schema()).drop("part")


def _day_parts(col: Column) -> Column:
    return F.to_date(col)


def hourly_revenue_view(codes: list[str]) -> FeedView:
    return FeedView(
        "hourly_revenue",
        prepare=lambda ev: views.feed_purchases(ev, codes).withColumn("part", _day_parts(F.col("invoicedate"))),
        compute=views.hourly_revenue,
        part_type=T.DateType(),
    )


def _next_days(parts: list) -> list:
    return sorted(set(parts) | {p + dt.timedelta(days=1) for p in parts})


def _window_days(rows: DataFrame) -> DataFrame:
    h = hour_start(F.col("invoicedate"))
    first = F.to_date(h - F.expr("INTERVAL 23 HOURS"))
    return rows.filter(F.col("invoicedate").isNotNull()).select(
        F.explode(F.array_distinct(F.array(first, F.to_date(h)))).alias("part")
    )


def sliding_revenue_view(codes: list[str]) -> FeedView:
    return FeedView(
        "sliding_revenue",
        prepare=lambda ev: views.feed_purchases(ev, codes).withColumn("part", _day_parts(F.col("invoicedate"))),
        compute=views.sliding_revenue,
        part_type=T.DateType(),
        store_parts=_next_days,
        result_parts=_window_days,
    )


def customer_sessions_view(codes: list[str]) -> FeedView:
    return FeedView(
        "customer_sessions",
        prepare=lambda ev: views.feed_purchases(ev, codes).withColumn("part", views.customer_bucket(F.col("customer_id"))),
        compute=views.customer_sessions,
        part_type=T.IntegerType(),
    )


def running_customer_totals_view(codes: list[str]) -> FeedView:
    return FeedView(
        "running_customer_totals",
        prepare=lambda ev: views.feed_purchases(ev, codes).withColumn("part", views.customer_bucket(F.col("customer_id"))),
        compute=views.running_customer_totals,
        part_type=T.IntegerType(),
    )


def top_products_daily_view(codes: list[str]) -> FeedView:
    return FeedView(
        "top_products_daily",
        prepare=lambda ev: views.feed_purchases(ev, codes).withColumn("part", _day_parts(F.col("invoicedate"))),
        compute=views.top_products_daily,
        part_type=T.DateType(),
    )


def quality_monitor_view(codes: list[str]) -> FeedView:
    return FeedView(
        "quality_monitor",
        prepare=lambda ev: ev.withColumn("part", _day_parts(F.col("first_arrived_at"))),
        compute=lambda ev: views.quality_monitor(ev, codes),
        part_type=T.DateType(),
        part_by_arrival=True,
    )


def raw_loader_view() -> FeedView:
    return FeedView(
        "line_events_to_raw",
        prepare=lambda ev: ev.select(*EVENT_COLUMNS).withColumn("part", _day_parts(F.col("invoicedate"))),
        compute=None,
        part_type=T.DateType(),
    )


def watermarked_hourly_revenue(
    spark: SparkSession,
    source: str,
    codes: list[str],
    sink: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> None:
    """Hourly feed revenue finalised once the order-time watermark passes the hour.

    Native Structured Streaming: a watermark on the order time bounds the
    state; duplicates are dropped within the watermark; each hour's row is
    appended once, when no event within ``lateness`` of it can still come.
    Events older than the watermark are dropped, by design of this view.
    """
    stream = feed_stream(spark, source, max_files_per_trigger).filter(F.col("invoicedate").isNotNull())
    # Watermarks need an instant: the one at which a clock without time zone or
    # clock changes shows the order time. The output turns it back.
    stream = stream.withColumn("event_time", F.timestamp_seconds(clock_seconds(F.col("invoicedate"))))
    deduped = stream.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    purchases = views.feed_purchases(deduped, codes)
    hourly = purchases.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    out = hourly.select(
        from_clock_seconds(F.unix_seconds("w.start")).alias("window_start"),
        from_clock_seconds(F.unix_seconds("w.end")).alias("window_end"),
        "lines",
        "revenue",
    )
    query = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
