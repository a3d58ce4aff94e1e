"""Stages joined by logs, and tables kept up to date by streams, against batches and plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.plans import capture_jobs, frame_jobs, inputs
from tickstream.session import run_folder
from tickstream.streaming import live_tables, stages
from tickstream.streaming.batch_tables import BatchTable, Progress


def in_ms(captures):
    return {t: [(c.ts.replace(microsecond=c.ts.microsecond // 1000 * 1000), c.price) for c in l] for t, l in captures.items()}


@pytest.mark.parametrize("stops", [0, 2])
def test_the_board_shows_the_latest_ticks(spark, sf001, stops):
    board = live_tables.market_board_stream_job(spark, sf001, stops)
    latest = {}
    for r in frame_jobs.tick_table_job(spark, sf001).select(*board.columns).collect():
        if r.pair_id not in latest or (r.ts, r.partition, r.offset, r.tick_pos) > latest[r.pair_id][:4]:
            latest[r.pair_id] = (r.ts, r.partition, r.offset, r.tick_pos, r)
    assert sorted(board.collect()) == sorted(v[4] for v in latest.values())


def test_an_older_tick_never_replaces_a_newer_one(spark):
    # Made-up frames: the second batch brings an older tick, the third an equally old one.
    board = live_tables.MarketBoard(run_folder(spark, "board_test"))

    def frame(partition, offset, second, price):
        tick = f'[7,"{price}","1.1","0.9","0.1","5","6",0,"1.2","0.8",0,0]'
        return partition, offset, f"2026-03-02T10:00:{second:02d}.000 UTC", f"[1002,null,{tick}]", dt.datetime(2026, 3, 2)

    shown = []
    for number, row in enumerate([frame(1, 0, 30, "1.5"), frame(0, 5, 20, "9.9"), frame(0, 6, 30, "8.8"), frame(1, 1, 30, "2.5")]):
        board.take(spark.createDataFrame([row], schemas.LOG_SCHEMA), number)
        shown += [r.last_price for r in board.current(spark, board.board).collect()]
    assert shown == ["1.5", "1.5", "1.5", "2.5"]


def expected_periods(rows, gap=dt.timedelta(minutes=10)):
    times = defaultdict(list)
    for r in rows:
        times[r.ticker].append(r.ts)
    found = []
    for ticker, own in times.items():
        own.sort()
        starts = [i for i, t in enumerate(own) if i == 0 or t - own[i - 1] > gap]
        for start, end in zip(starts, [*starts[1:], len(own)], strict=True):
            found.append((ticker, own[start], own[end - 1], end - start, own[end] if end < len(own) else None))
    return sorted(found, key=str)


@pytest.mark.parametrize("stops", [0, 2])
def test_trading_periods_do_not_depend_on_batches(spark, sf001, stops):
    found = live_tables.quiet_periods_stream_job(spark, sf001, stops).select("ticker", "first_ts", "last_ts", "n_captures", "quiet_until").collect()
    assert sorted(map(tuple, found), key=str) == expected_periods(capture_jobs.import_captures_job(spark, sf001).collect())


def test_a_late_capture_joins_two_periods(spark):
    # Made-up captures: minutes 0 and 18 are apart until minute 9 comes.
    periods = live_tables.TradingPeriods(run_folder(spark, "periods_test"))
    sizes = []
    for offset, minute in enumerate([0, 18, 40, 9, 8]):
        value = f'{{"timeStamp": {1_772_445_600_000 + minute * 60_000}, "value": 1}}'
        periods.take(spark.createDataFrame([(0, offset, "A", value, dt.datetime(2026, 3, 2))], schemas.LOG_SCHEMA), offset)
        sizes.append(sorted(r.n_captures for r in periods.with_quiet(spark).collect()))
    assert sizes == [[1], [1, 1], [1, 1, 1], [1, 3], [1, 4]]


def expected_resent(rows, keep=dt.timedelta(hours=12)):
    seen, time, resent = set(), {}, set()
    for r in sorted({(r.partition, r.offset): r for r in rows}.values(), key=lambda r: (r.partition, r.offset)):
        content = (r.partition, r.key, r.value)
        if r.ts and (r.partition not in time or r.ts > time[r.partition]):
            time[r.partition] = r.ts
        if r.key is not None and r.value is not None:
            if content in seen and r.ts and r.ts + keep > time[r.partition]:
                resent.add((r.partition, r.offset))
            seen.add(content)
    return resent


@pytest.mark.parametrize("stops", [0, 2])
def test_resent_frames_are_left_out(spark, sf001, stops):
    log = inputs.frames(spark, sf001)
    rows = live_tables.with_key_time(log).collect()
    cleaned = live_tables.drop_resent_frames_stream_job(spark, sf001, stops)
    found = {(r.partition, r.offset): r for r in cleaned.collect()}
    resent = expected_resent(rows)
    assert resent and cleaned.count() == len(found)
    assert found.keys() == {(r.partition, r.offset) for r in rows} - resent
    assert cleaned.exceptAll(log.distinct()).count() == 0


def test_old_contents_are_forgotten(spark):
    # Made-up records: each is sent again in a later batch, after 1 and after 13 hours of event time.
    frames = live_tables.ResentFilter(run_folder(spark, "resent_test"))

    def record(offset, hour, value):
        return 0, offset, f"2026-03-02T{hour:02d}:00:00.000 UTC", value, dt.datetime(2026, 3, 2)

    batches = [[record(0, 1, "a"), record(1, 1, "b")], [record(2, 2, "c"), record(3, 1, "a")], [record(4, 14, "d"), record(5, 1, "b"), record(6, 14, "d")]]
    for number, rows in enumerate(batches):
        frames.take(spark.createDataFrame(rows, schemas.LOG_SCHEMA), number)
    assert sorted(r.offset for r in frames.resent.whole(spark).collect()) == [3, 6]
    assert frames.current(spark, frames.seen).where(F.col("ts") < "2026-03-02 02:00:00").count() == 0
    assert isinstance(frames.cleaned, BatchTable) and frames.cleaned.whole(spark).count() == 5


def test_unread_records_stay_in_the_tasks_that_read_them(spark, capsys):
    progress = Progress(run_folder(spark, "progress_test"))
    log = spark.range(200).selectExpr("int(id % 3) as partition", "id as offset", "timestamp_seconds(id) as log_time")
    progress.unread(log, 0).explain()
    progress.write(progress.after(log.where("offset < 100"), 0), 0)
    unread = progress.unread(log, 1)
    unread.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert unread.count() == 100


def test_windows_are_dealt_once(spark, capsys):
    row = (0, 5, "7", dt.datetime(2021, 2, 20, 17, 30, 43), 1.5, dt.datetime(2021, 2, 20, 17, 30))
    rows = spark.createDataFrame([row, row], f"{stages.CAPTURE}, group_start timestamp")
    windows = stages.log_windows("unused").collect(rows)
    windows.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [(w.ticker, w.label, w.captures) for w in windows.collect()] == [("7", "2021-02-20:1731:00", [(row[3], 1.5)])]
