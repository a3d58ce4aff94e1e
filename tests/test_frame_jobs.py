"""Frame-level jobs checked against the plain-Python statement of the rules."""

from __future__ import annotations

import pytest

from tests import frame_rules as R
from tests.test_frames import _naive, _raw
from tickstream.plans import frame_jobs
from tickstream.plans import inputs
from tickstream.session import run_folder


@pytest.fixture(scope="module")
def raw_odd(spark, odd):
    return _raw(spark, odd)


def test_decode_frames(spark, odd, raw_odd):
    got = {(r.partition, r.offset): (r.channel, r.n_ticks) for r in frame_jobs.decode_frames_job(spark, odd).collect()}
    want = {}
    for r in R.records(raw_odd).itertuples(index=False):
        fe = R.frame_elements(r.value)
        if fe is not None:
            want[(r.partition, r.offset)] = (fe[0], len(fe[1]))
    assert got == want


def test_decode_ticks(spark, odd, raw_odd):
    rows = frame_jobs.decode_ticks_job(spark, odd).collect()
    got = {(r.partition, r.offset, r.tick_pos, r.pair_id, r.last_price, r.is_frozen) for r in rows}
    assert len(rows) == len(got)
    assert got == R.expected_decoded_ticks(raw_odd)


def test_minute_price_lists(spark, odd, raw_odd):
    rows = frame_jobs.minute_price_lists_job(spark, odd).collect()
    got = {(r.ticker, _naive(r.window_start)): list(r.prices) for r in rows}
    assert all(r.n_prices == len(r.prices) for r in rows)
    assert got == R.expected_minute_lists(raw_odd)


def test_whole_second_times(spark, odd, raw_odd):
    rows = frame_jobs.flatten_feed_whole_seconds_job(spark, odd).collect()
    got = {(r.partition, r.offset, r.tick_pos, r.ticker, _naive(r.ts), r.price) for r in rows}
    assert len(rows) == len(got)
    assert got == R.expected_whole_second_captures(raw_odd)


def test_read_frame_log(spark, odd):
    recs = inputs.recordings(spark, odd).toPandas()
    want = {
        (r.file_name, i + 1, line)
        for r in recs.itertuples(index=False)
        for i, line in enumerate(R.split_lines(r.body))
    }
    rows = frame_jobs.read_frame_log_job(spark, odd).collect()
    assert {(r.file_name, r.line_no, r.value) for r in rows} == want
    assert len(rows) == len(want)


def test_line_splitting(spark):
    # Bodies made up for the test: every kind of line break and end.
    bodies = [("a", "x\ny\r\nz\rw"), ("b", "x\n"), ("c", ""), ("d", "\n\nx\r\n"), ("e", "x\r")]
    df = spark.createDataFrame(bodies, "file_name string, body string")
    from tickstream.sources.recordings import read_frame_log

    got = sorted((r.file_name, r.line_no, r.value) for r in read_frame_log(df).collect())
    want = sorted((f, i + 1, line) for f, b in bodies for i, line in enumerate(R.split_lines(b)))
    assert got == want


def test_flatten_recordings(spark, odd):
    recs = inputs.recordings(spark, odd).toPandas()
    want = set()
    for r in recs.itertuples(index=False):
        for i, line in enumerate(R.split_lines(r.body)):
            status, ticks = R.classify(None, line, ts=True)
            if status == "ok":
                for pos, t in enumerate(ticks):
                    want.add((r.file_name, i + 1, pos, str(t[0]), float(t[1])))
    rows = frame_jobs.flatten_recordings_job(spark, odd).collect()
    assert {(r.file_name, r.line_no, r.tick_pos, r.ticker, r.price) for r in rows} == want


def test_frozen_pairs(spark, odd, raw_odd):
    from collections import defaultdict

    agg = defaultdict(lambda: [0, 0, None, None])
    for r in R.records(raw_odd).itertuples(index=False):
        status, ticks = R.classify(r.key, r.value)
        if status != "ok":
            continue
        ts = R.key_time(r.key)
        for t in ticks:
            a = agg[t[0]]
            a[1] += 1
            if t[7] > 0:
                a[0] += 1
                a[2] = ts if a[2] is None or ts < a[2] else a[2]
                a[3] = ts if a[3] is None or ts > a[3] else a[3]
    want = {k: tuple(v) for k, v in agg.items() if v[0] > 0}
    rows = frame_jobs.frozen_pairs_job(spark, odd).collect()
    got = {r.pair_id: (r.n_frozen, r.n_ticks, _naive(r.first_ts), _naive(r.last_ts)) for r in rows}
    assert got == want


def test_tick_table(spark, odd, raw_odd):
    want = set()
    for r in R.records(raw_odd).itertuples(index=False):
        status, ticks = R.classify(r.key, r.value)
        if status != "ok":
            continue
        ts = R.key_time(r.key)
        for pos, t in enumerate(ticks):
            want.add((r.partition, r.offset, pos, ts, t[0], *t[1:7], t[7] > 0, t[8], t[9]))
    rows = frame_jobs.tick_table_job(spark, odd).collect()
    got = {
        (r.partition, r.offset, r.tick_pos, _naive(r.ts), r.pair_id, r.last_price, r.lowest_ask, r.highest_bid,
         r.pct_change, r.base_volume, r.quote_volume, r.is_frozen, r.high_24h, r.low_24h)
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == want


def test_to_captures_drops_only_bad_ticks(spark, odd, raw_odd):
    want = set()
    for r in R.records(raw_odd).itertuples(index=False):
        fe = R.frame_elements(r.value)
        ts = R.key_time(r.key)
        if fe is None or fe[0] != 1002 or ts is None:
            continue
        for pos, t in enumerate(fe[1]):
            if R.tick_decodes(t) and R.is_decimal(t[1]):
                want.add((r.partition, r.offset, pos, str(t[0]), ts, float(t[1])))
    rows = frame_jobs.to_captures_job(spark, odd).collect()
    got = {(r.partition, r.offset, r.tick_pos, r.ticker, _naive(r.ts), r.price) for r in rows}
    assert len(rows) == len(got)
    assert got == want


def test_append_capture_log_twice(spark, sf001):
    table = f"{run_folder(spark, 'append_twice_test')}/captures"
    once = frame_jobs.append_capture_log_job(spark, sf001, table).count()
    assert frame_jobs.append_capture_log_job(spark, sf001, table).count() == once > 0
