"""Matching cancellations in the feed: worked by hand, over several batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.schemas import LINE_EVENT_SCHEMA
from tillroll.streaming.cancellations import REMEMBERED, CancellationMatcher, match

MAY = dt.datetime(2010, 5, 1, 12, 0)
day = lambda n: MAY + dt.timedelta(days=n)


def _event(event_id, arrived, ordered, invoice="1", quantity=3, code="p", who="a"):
    return (event_id, day(arrived), invoice, code, "MUG", quantity, None if ordered is None else day(ordered), Decimal("2.00"), who, "France")


# Made-up feed in arrival order, in days from 1 May.
FEED = [
    _event(1, 0, 0),
    _event(2, 1, 1, quantity=5),
    _event(3, 2, 2, "C1", -3),  # undoes 4, which arrives later
    _event(1, 2.5, 0),  # delivered again
    _event(4, 4, 1.5),
    _event(5, 5, 1.5, quantity=7),  # as late as 4: the greater id counts
    _event(3, 6, 2, "C1", -3),
    _event(6, 7, -4),  # eleven days late: left out
    _event(7, 8, 8, "C2", -3, who="b"),  # nothing bought
    _event(8, 9, None, "C3", -3),
    _event(9, 20, 20, "C4", 3, code="q"),
    _event(10, 30, 20, code="q"),  # exactly ten days late: just in time
    _event(11, 91.5, 91.5, "C5", -1),  # 90 days after 4 and 5
    _event(12, 91.6, 91.6, "C6", -1),  # a little too late for them
    _event(13, 95, 95, "C7", -1, who=" "),
]
EXPECTED = {3: (5, 7), 7: (None, None), 9: (10, 3), 11: (5, 7), 12: (None, None)}


def _deliver(spark, folder, events, number):
    path = os.path.join(folder, f"feed-{number}.parquet")
    spark.createDataFrame(events, LINE_EVENT_SCHEMA).toPandas().astype({"quantity": "int64"}).to_parquet(path, coerce_timestamps="us")
    os.utime(path, (10**9 + number * 10,) * 2)


def _found(rows):
    found = {r.event_id: (r.matched_event_id, r.matched_quantity) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("size", [1, 4, 100])
def test_any_cut_into_batches(spark, tmp_path, size):
    source, root = tmp_path / "feed", str(tmp_path / "state")
    source.mkdir()
    given = {}
    for number, at in enumerate(range(0, len(FEED), size)):
        _deliver(spark, source, FEED[at : at + size], number)
        if size == 4 or at + size >= len(FEED):
            # A new matcher each time: the job was stopped and started again.
            matcher = CancellationMatcher(spark, str(source), ["POST"], root)
            matcher.run(max_files_per_trigger=1)
            certain = _found(matcher.certain_matches().collect())
            assert given.items() <= certain.items()
            given = certain
    assert _found(matcher.results().collect()) == EXPECTED
    assert set(given) == {3, 7, 9} and given.items() <= EXPECTED.items()
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{root}/remembered"))
    remembered = {r.event_id for r in spark.read.parquet(f"{root}/remembered/batch={last}").filter("kind <> 'clock'").collect()}
    assert remembered == {1, 2, 4, 5, 10, 11, 12}


def test_forgets_what_can_no_longer_match(spark, tmp_path):
    source, root = tmp_path / "feed", str(tmp_path / "state")
    source.mkdir()
    for number, events in enumerate((FEED, [_event(20, 105, 105)], [_event(21, 200, 199)])):
        _deliver(spark, source, events, number)
    matcher = CancellationMatcher(spark, str(source), [], root)
    matcher.run(max_files_per_trigger=1)
    # Folders of earlier batches go, too.
    assert sorted(os.listdir(f"{root}/remembered")) == ["batch=-1", "batch=1", "batch=2"]
    kept = lambda n: {r.event_id for r in spark.read.parquet(f"{root}/remembered/batch={n}").filter("kind <> 'clock'").collect()}
    assert kept(1) == {10, 20} and kept(2) == {20, 21}
    assert _found(matcher.certain_matches().collect()) == EXPECTED


def test_empty_feed(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    matcher = CancellationMatcher(spark, str(tmp_path / "feed"), [], str(tmp_path / "state"))
    matcher.run()
    assert matcher.results().collect() == []


def test_cancellations_are_not_held_against_every_purchase(spark, capsys):
    """A large account's pairs would grow with the square of its lines."""
    lines = spark.createDataFrame([], REMEMBERED)
    capsys.readouterr()
    match(lines, lines).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan
