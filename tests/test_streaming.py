"""Live-feed views: a stopped and restarted stream ends with the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tillroll.operators import staging
from tillroll.plans.merge import distinct_events
from tillroll.sources import tables
from tillroll.streaming import runner, views


@pytest.fixture(scope="module")
def feed_files(spark, data_root):
    """The odd feed cut into six Parquet files in arrival order."""
    events = tables.line_events(spark, os.path.join(data_root, "odd"))
    staged = tempfile.mkdtemp(prefix="tillroll-feed-")
    # A single-partition window is fine for this small test table.
    ordered = events.withColumn("_k", F.ntile(6).over(Window.orderBy("arrived_at", "event_id")))
    paths = []
    for k in range(1, 7):
        path = os.path.join(staged, f"part{k}")
        ordered.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return events, paths


_CLOCK = [1_000_000_000]


def _feed_into(source_dir, paths):
    """Drop the files into the watched folder in arrival order, with increasing times."""
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                _CLOCK[0] += 10
                target = os.path.join(source_dir, f"feed_{_CLOCK[0]}_{name}")
                shutil.copy(os.path.join(path, name), target)
                os.utime(target, (_CLOCK[0], _CLOCK[0]))


VIEWS = {
    "hourly": (runner.hourly_revenue_view, lambda ev, codes: views.hourly_revenue(views.feed_purchases(ev, codes))),
    "sliding": (runner.sliding_revenue_view, lambda ev, codes: views.sliding_revenue(views.feed_purchases(ev, codes))),
    "sessions": (runner.customer_sessions_view, lambda ev, codes: views.customer_sessions(views.feed_purchases(ev, codes))),
    "totals": (
        runner.running_customer_totals_view,
        lambda ev, codes: views.running_customer_totals(views.feed_purchases(ev, codes)),
    ),
    "top": (runner.top_products_daily_view, lambda ev, codes: views.top_products_daily(views.feed_purchases(ev, codes))),
    "quality": (runner.quality_monitor_view, lambda ev, codes: views.quality_monitor(ev, codes)),
}


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_restart_gives_batch_result(spark, feed_files, name):
    events, paths = feed_files
    codes = staging.code_list(None)
    make_view, batch = VIEWS[name]
    source = tempfile.mkdtemp(prefix="tillroll-source-")
    root = tempfile.mkdtemp(prefix="tillroll-state-")
    feed = runner.ViewRunner(spark, make_view(codes), source, root=root)
    _feed_into(source, paths[:2])
    feed.run(max_files_per_trigger=1)
    _feed_into(source, paths[2:])
    # Make the first batches replay once more, as after a crash before commit.
    feed.run(max_files_per_trigger=2)
    feed.run()
    got = spark_rows(feed.results())
    want = spark_rows(batch(distinct_events(events), codes).drop("part"))
    assert got == want


def test_raw_loader_keeps_each_event_once_with_first_arrival(spark, feed_files):
    events, paths = feed_files
    source = tempfile.mkdtemp(prefix="tillroll-source-")
    root = tempfile.mkdtemp(prefix="tillroll-state-")
    feed = runner.ViewRunner(spark, runner.raw_loader_view(), source, root=root)
    _feed_into(source, paths[:3])
    feed.run(max_files_per_trigger=1)
    _feed_into(source, paths[3:])
    feed.run()
    got = spark_rows(feed.events().select(*runner.EVENT_COLUMNS))
    want = spark_rows(distinct_events(events).select(*runner.EVENT_COLUMNS))
    assert got == want


@pytest.mark.parametrize("name", ["quality", "raw"])
def test_redelivery_after_midnight_counts_once(spark, name):
    """An event delivered late in the evening and again in a later batch on the next day."""
    line = ("536365", "85123A", "LANTERN", 6, "2010-12-01 08:26:00", "2.55", "17850", "France")  # made up for the test
    source, root, staged = (tempfile.mkdtemp(prefix="tillroll-midnight-") for _ in range(3))
    make = runner.raw_loader_view if name == "raw" else lambda: runner.quality_monitor_view(staging.code_list(None))
    feed = runner.ViewRunner(spark, make(), source, root=root)
    fields = ", ".join(f"{f.name} string" for f in runner.LINE_EVENT_SCHEMA)
    for number, arrived in enumerate(["2010-12-01 23:55:00", "2010-12-02 00:05:00"]):
        rows = spark.createDataFrame([tuple(map(str, (7, arrived, *line)))], fields)
        path = os.path.join(staged, str(number))
        rows.select([F.col(f.name).cast(f.dataType) for f in runner.LINE_EVENT_SCHEMA]).coalesce(1).write.parquet(path)
        _feed_into(source, [path])
        feed.run()
    assert feed.events().count() == 1
    if name == "quality":
        assert feed.results().agg(F.sum("events")).first()[0] == 1


def _events(spark, rows):
    """Feed rows of ordinary sales (made up for the test) from (event_id, order time)."""
    fields = ", ".join(f"{f.name} string" for f in runner.LINE_EVENT_SCHEMA)
    lines = [tuple(map(str, (n, "2011-03-14 00:00:00", n, "85123A", "LANTERN", 1, at, "2.50", "17850", "France"))) for n, at in rows]
    return spark.createDataFrame(lines, fields).select([F.col(f.name).cast(f.dataType) for f in runner.LINE_EVENT_SCHEMA])


@pytest.fixture
def changing_clock(spark):
    """A session time zone whose clocks go from 02:00 to 03:00 on 2011-03-13."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_sessions_ignore_clock_changes(spark, changing_clock):
    events = _events(spark, [(1, "2011-03-13 01:50:00"), (2, "2011-03-13 02:20:00"), (3, "2011-03-13 03:05:00")])
    sessions = views.customer_sessions(views.feed_purchases(events, staging.code_list(None)))
    found = sorted((str(r.session_start), str(r.session_end), r.lines) for r in sessions.collect())
    assert found == [("2011-03-13 01:50:00", "2011-03-13 02:20:00", 2), ("2011-03-13 03:05:00", "2011-03-13 03:05:00", 1)]


def test_watermark_finalises_hours_and_drops_late_events(spark, changing_clock):
    """Four batches; with two hours of lateness, the third one's event comes after its hour is final."""
    source, staged, state = (tempfile.mkdtemp(prefix="tillroll-watermark-") for _ in range(3))
    batches = [
        [(1, "2011-03-13 02:10:00"), (2, "2011-03-13 04:30:00")],
        [(1, "2011-03-13 02:10:00"), (3, "2011-03-13 02:50:00"), (4, "2011-03-13 05:30:00")],
        [(5, "2011-03-13 02:55:00")],
        [(6, "2011-03-13 08:30:00")],
    ]
    sink = os.path.join(state, "result")
    for number, rows in enumerate(batches):
        path = os.path.join(staged, str(number))
        _events(spark, rows).coalesce(1).write.parquet(path)
        _feed_into(source, [path])
        runner.watermarked_hourly_revenue(spark, source, staging.code_list(None), sink, os.path.join(state, "checkpoint"))
    found = sorted((str(r.window_start), str(r.window_end), r.lines, float(r.revenue)) for r in spark.read.parquet(sink).collect())
    assert found == [
        ("2011-03-13 02:00:00", "2011-03-13 03:00:00", 2, 5.0),
        ("2011-03-13 04:00:00", "2011-03-13 05:00:00", 1, 2.5),
        ("2011-03-13 05:00:00", "2011-03-13 06:00:00", 1, 2.5),
    ]
