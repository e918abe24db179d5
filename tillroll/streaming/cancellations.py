"""Matching cancellations of the live feed with the purchases that they undo.

Lines arrive up to ten days after their order time. So a cancellation's match is certain
once the feed has moved on more than ten days past it; then its row is written, once. Until
then it waits. A purchase is remembered while a cancellation that reaches back to it
can still arrive. Each batch reads the lines remembered by the batch before and writes its own,
so that a batch repeated after a failure gives the same files again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.text import starts_with
from tillroll.operators.staging import validity_rule
from tillroll.plans.merge import distinct_events
from tillroll.storage import remove_folder
from tillroll.streaming.runner import feed_stream, view_root

DAYS_LATE = 10  # lines that arrive later than this are left out
DAYS_BACK = 90  # how long before its cancellation a purchase may be

REMEMBERED = "kind string, event_id bigint, customer_id string, stockcode string, invoicedate timestamp_ntz, quantity bigint"
MATCHED = "event_id bigint, customer_id string, stock_code string, cancel_ts timestamp_ntz, quantity bigint, matched_event_id bigint, matched_ts timestamp_ntz, matched_quantity bigint"


def _days(n: int):
    return F.make_dt_interval(days=F.lit(n))


def relevant_lines(events: DataFrame, codes: list[str]) -> DataFrame:
    """The cancellations and purchases among ``events`` (one row per event) that arrived in time."""
    cancelled = starts_with(F.col("invoice"), config.CANCELLATION_PREFIX)
    kind = F.when(cancelled, "cancellation").when(F.col("quantity") > 0, "purchase")
    in_time = F.col("first_arrived_at") <= F.col("invoicedate") + _days(DAYS_LATE)
    lines = events.filter(validity_rule(codes) & in_time).withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return lines.select("kind", "event_id", "customer_id", "stockcode", "invoicedate", "quantity")


def match(cancellations: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each cancellation with the latest purchase of the same product by the same customer up to 90 days before it."""
    # Both in order of time: the latest purchase so far is the only one that counts. So a large account's
    # cancellations aren't each held against all its purchases.
    columns = ["event_id", "customer_id", "stockcode", "invoicedate", "quantity"]
    bought = purchases.select(*columns, F.struct(F.col("invoicedate").alias("ts"), "event_id", "quantity").alias("purchase"))
    # The range up to a time includes all lines of that time.
    so_far = Window.partitionBy("customer_id", "stockcode").orderBy("invoicedate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lines = cancellations.select(*columns).unionByName(bought, allowMissingColumns=True).withColumn("last", F.max("purchase").over(so_far))
    latest = lines.filter("purchase IS NULL").withColumn("m", F.when(F.col("last.ts") >= F.col("invoicedate") - _days(DAYS_BACK), F.col("last")))
    return latest.select(
        "event_id",
        "customer_id",
        F.col("stockcode").alias("stock_code"),
        F.col("invoicedate").alias("cancel_ts"),
        "quantity",
        F.col("m.event_id").alias("matched_event_id"),
        F.col("m.ts").alias("matched_ts"),
        F.col("m.quantity").alias("matched_quantity"),
    )


class CancellationMatcher:
    """Runs the matching over one feed; progress, remembered lines and results lie under ``root``."""

    def __init__(self, spark: SparkSession, source: str, codes: list[str], root: str | None = None):
        self.spark, self.source, self.codes = spark, source, codes
        self.root = root or view_root(spark, "cancellations_matched", source)
        self._written: list[str] = []

    def _remembered_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "remembered", f"batch={batch_id}")

    def _matched_path(self, batch_id: int) -> str:
        return os.path.join(self.root, "matched", f"batch={batch_id}")

    def _remembered(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(REMEMBERED).parquet(self._remembered_path(batch_id))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = distinct_events(batch)
        clock = events.agg(F.max("first_arrived_at").alias("invoicedate")).select(F.lit("clock").alias("kind"), "invoicedate")
        known = self._remembered(batch_id - 1).unionByName(relevant_lines(events, self.codes)).unionByName(clock, allowMissingColumns=True)
        # A line delivered again in a later batch is remembered once.
        known = known.dropDuplicates(["kind", "event_id", "invoicedate"]).persist()
        try:
            now = known.filter("kind = 'clock'").agg(F.max("invoicedate")).first()[0]
            certain = F.col("invoicedate") + _days(DAYS_LATE) < F.lit(now)
            cancellations, purchases = known.filter("kind = 'cancellation'"), known.filter("kind = 'purchase'")
            match(cancellations.filter(certain), purchases).write.mode("overwrite").parquet(self._matched_path(batch_id))
            needed = (
                (F.col("kind") == "clock") & (F.col("invoicedate") == F.lit(now))
                | (F.col("kind") == "cancellation") & ~certain
                | (F.col("kind") == "purchase") & (F.col("invoicedate") + _days(DAYS_LATE + DAYS_BACK) >= F.lit(now))
            )
            path = self._remembered_path(batch_id)
            known.filter(needed).write.mode("overwrite").parquet(path)
        finally:
            known.unpersist()
        # A repeated batch needs the lines of the one before it, nothing older.
        self._written.append(path)
        if len(self._written) > 2:
            remove_folder(self.spark, self._written.pop(0))

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process every file available now, then stop (resumes from the checkpoint next time)."""
        for path, schema in ((self._remembered_path(-1), REMEMBERED), (self._matched_path(-1), MATCHED)):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        query = (
            feed_stream(self.spark, self.source, max_files_per_trigger)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def certain_matches(self) -> DataFrame:
        """The rows written so far, which no later line changes."""
        return self.spark.read.schema(MATCHED).option("recursiveFileLookup", True).parquet(os.path.join(self.root, "matched"))

    def results(self) -> DataFrame:
        """Every cancellation so far: those still waiting have the match that holds if the feed ends here."""
        batches = self.spark.read.schema(f"{REMEMBERED}, batch int").parquet(os.path.join(self.root, "remembered"))
        last = batches.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        left = self._remembered(last)
        return self.certain_matches().unionByName(match(left.filter("kind = 'cancellation'"), left.filter("kind = 'purchase'")))
