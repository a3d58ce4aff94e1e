"""Streaming jobs against their batch counterparts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.operators.windows import mark_late, window_feed
from tickstream.plans import capture_jobs, flatten, frame_jobs, inputs, market
from tickstream.session import run_folder
from tickstream.sources.logs import read_log_stream
from tickstream.sources.wire import import_captures
from tickstream.streaming import jobs, stages
from tickstream.streaming.batch_tables import run_batches
from tickstream.streaming.replay import land_slice, stage_slices


def _rows(df, key):
    rows = df.collect()
    found = {tuple(r[k] for k in key): r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(
    ("stream", "batch", "key"),
    [
        (jobs.flatten_feed_stream_job, frame_jobs.flatten_feed_job, ["partition", "offset", "tick_pos"]),
        (jobs.fill_event_time_stream_job, frame_jobs.fill_event_time_job, ["partition", "offset"]),
        (jobs.window_feed_stream_job, capture_jobs.window_minutes_feed_job, ["ticker", "window_start"]),
        (jobs.market_feed_stream_job, market.market_feed_job, ["label"]),
    ],
)
@pytest.mark.parametrize("stops", [0, 2])
def test_streams_equal_batches(spark, sf001, stream, batch, key, stops):
    found = _rows(stream(spark, sf001, stops), key)
    assert found and found == _rows(batch(spark, sf001), key)


def test_odd_logs_give_the_same_windows_as_a_batch(spark, odd):
    key = ["ticker", "window_start"]
    assert _rows(jobs.window_feed_restart_job(spark, odd), key) == _rows(capture_jobs.window_minutes_feed_job(spark, odd), key)


def test_chained_snapshots_hold_all_closed_windows(spark, sf001):
    found = _rows(jobs.chained_snapshot_stream_job(spark, sf001, 2), ["label"])
    captures = flatten.captures_of(flatten.decode_feed(inputs.frames(spark, sf001)))
    expected: dict = {}
    for w in window_feed(captures, "1 minute", "1 minute", ("offset", "tick_pos")).collect():
        expected.setdefault((w.label,), {})[w.ticker] = w.captures
    assert {k: r["captures"] for k, r in found.items()} == expected


def test_late_rows_equal_those_of_a_batch(spark, sf001):
    cols = ["partition", "offset", "ticker", "ts", "window_start", "stream_time"]
    batch = mark_late(inputs.capture_log_captures(spark, sf001), "1 minute", "1 minute").filter("late").select(*cols).distinct()
    late = jobs.window_feed_stream_late_rows_job(spark, sf001)
    assert late.count() > 0 and late.filter(F.col("price").isNull()).count() == 0
    assert sorted(late.select(*cols).collect()) == sorted(batch.collect())


def test_partitions_that_lag_behind_lose_nothing(spark):
    """Three partitions, one 10 minutes and one 2 hours behind, cut into batches at any place; all records are made up."""
    draw, start = random.Random(3), 1_772_445_600_000
    rows = []
    for p, lag in enumerate((0, 600_000, 7_200_000)):
        for o in range(300):
            time = start + o * 20_000 - lag - (draw.randint(0, 200_000) if o % 20 == 0 else 0)
            written = dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=20 * o)
            rows.append((p, o, draw.choice("AB"), f'{{"timeStamp": {time}, "value": {o}}}', written))
    log = spark.createDataFrame(rows, schemas.LOG_SCHEMA)
    captures = import_captures(log)
    expected = _rows(window_feed(captures, "1 minute", "1 minute"), ["ticker", "window_start"])
    late = mark_late(captures, "1 minute", "1 minute").where("late").count()
    assert late > 0
    run = run_folder(spark, "lag_test")
    windows = stages.log_windows(f"{run}/windows")
    cuts = [0, 90, 91, 200, 300]
    for first, last in zip(cuts, cuts[1:], strict=False):
        # Each batch also brings back some records of the one before.
        log.where((F.col("offset") >= max(first - 10, 0)) & (F.col("offset") < last)).write.mode("append").parquet(f"{run}/landing")
        run_batches(read_log_stream(spark, f"{run}/landing"), stages.take_captures(windows), f"{run}/checkpoint").awaitTermination()
    before = _rows(windows.closed.whole(spark).drop("batch_id"), ["ticker", "window_start"])
    assert before and all(expected[k] == w for k, w in before.items())
    windows.end(spark)
    windows.end(spark)
    assert _rows(windows.closed.whole(spark).drop("batch_id"), ["ticker", "window_start"]) == expected
    assert windows.late(spark).count() == late


def test_a_batch_run_again_changes_nothing(spark, sf001):
    run = run_folder(spark, "again_test")
    windows = stages.log_windows(f"{run}/windows")
    log, key = inputs.log(spark, sf001, "capture_log"), ["ticker", "window_start"]
    take = stages.take_captures(windows)
    halves = [log.where("offset < 150"), log.where("offset >= 150")]
    for number, half in enumerate(halves):
        take(half, number)
    once = _rows(windows.closed.whole(spark), key)
    take(halves[1], 1)
    assert once and _rows(windows.closed.whole(spark), key) == once


def test_idle_partitions_hold_nothing_open(spark):
    """One partition falls silent; after 5 minutes on the log's clock the others go on without it.  All records are made up."""
    start = dt.datetime(2026, 3, 2, 10)
    rows = [
        (p, o, "A", f'{{"timeStamp": {1_772_445_600_000 + o * 60_000}, "value": 1}}', start + dt.timedelta(minutes=o))
        for p, size in ((0, 20), (1, 2)) for o in range(size)
    ]
    log = spark.createDataFrame(rows, schemas.LOG_SCHEMA)
    for idle, closed in ((None, 0), ("5 minutes", 18)):
        windows = stages.log_windows(f"{run_folder(spark, 'idle_test')}/windows", idle=idle)
        stages.take_captures(windows)(log, 0)
        assert windows.closed.whole(spark).count() == closed


def _made_up_log(spark):
    """A log whose write times dip behind the partition's latest one, with one record twice."""
    base = dt.datetime(2026, 3, 2)
    rows = [
        (p, o, None, f"v{o}", base + dt.timedelta(minutes=(o * 7 + p) % 50 if o % 9 else o))
        for p in range(2) for o in range(60)
    ]
    return spark.createDataFrame([*rows, rows[5]], schemas.LOG_SCHEMA)


def test_replay_keeps_partition_order(spark):
    log, run = _made_up_log(spark), run_folder(spark, "replay_test")
    assert stage_slices(log, f"{run}/slices", rows_per_slice=31) == 4
    ends, landed = {}, 0
    for number in range(4):
        land_slice(log, f"{run}/slices", number, f"{run}/landing-{number}")
        rows = spark.read.parquet(f"{run}/landing-{number}").collect()
        landed += len(rows)
        assert all(r.offset > ends.get(r.partition, -1) for r in rows)
        ends |= {p: max(r.offset for r in rows if r.partition == p) for p in {r.partition for r in rows}}
    assert landed == log.count()


def test_cutting_a_log_into_slices_copies_no_texts(spark):
    log, run = _made_up_log(spark), run_folder(spark, "replay_test")
    stage_slices(log, f"{run}/slices", at_least=3)
    ranges = spark.read.parquet(f"{run}/slices")
    assert not {"key", "value"} & set(ranges.columns) and ranges.count() == 2 * 3


def test_replay_of_an_empty_log(spark):
    log, run = _made_up_log(spark).limit(0), run_folder(spark, "replay_test")
    assert stage_slices(log, f"{run}/slices") == 1
    land_slice(log, f"{run}/slices", 0, f"{run}/landing")
    assert spark.read.schema(log.schema).parquet(f"{run}/landing").count() == 0


def test_copies_in_later_batches_are_written_once(spark):
    run = run_folder(spark, "copies_test")

    def frame(offset, price):
        # Made-up frames: a price that is no number is rejected.
        tick = f'[125,"{price}","1.1","0.9","0.1","5","6",0,"1.2","0.8",0,0]'
        return 0, offset, "2026-03-02T10:00:00.000 UTC", f"[1002,null,{tick}]", dt.datetime(2026, 3, 2, 10)

    good, bad = frame(0, "1.5"), frame(1, "none")
    decoder = stages.FrameDecoder(f"{run}/frames")
    for batch in ([good, bad], [good, bad, frame(2, "2.5")], [frame(2, "2.5"), bad], [frame(3, "3.5")]):
        spark.createDataFrame(batch, schemas.LOG_SCHEMA).write.mode("append").parquet(f"{run}/landing")
        decoder.start(read_log_stream(spark, f"{run}/landing"), f"{run}/checkpoint").awaitTermination()
    assert sorted((r.offset, r.price) for r in decoder.captures(spark).collect()) == [(0, 1.5), (2, 2.5), (3, 3.5)]
    assert [r.offset for r in decoder.quarantine(spark).collect()] == [1]
