"""Candles, windows at several resolutions and the report of repeated records, against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests import frame_rules as R
from tests.test_frames import _naive, _raw
from tickstream.plans import candles, inputs, market, replay_report

EPOCH = datetime(1970, 1, 1)


def test_candles(spark, odd):
    prices = defaultdict(list)
    for r in R.records(_raw(spark, odd)).itertuples(index=False):
        status, ticks = R.classify(r.key, r.value)
        if status == "ok":
            ts = R.key_time(r.key)
            for pos, t in enumerate(ticks):
                for width in candles.MINUTE_HOUR_DAY:
                    start = ts - (ts - EPOCH) % timedelta(milliseconds=width)
                    prices[width, str(t[0]), start].append((ts, r.partition, r.offset, pos, float(t[1])))
    want = {}
    for key, rows in prices.items():
        values = [row[-1] for row in sorted(rows)]
        want[key] = (values[0], max(values), min(values), values[-1], len(values))
    rows = candles.candle_feed_job(spark, odd).collect()
    assert len(rows) == len(want)
    assert {(r.width_ms, r.ticker, _naive(r.window_start)): (r.open, r.high, r.low, r.close, r.n_prices) for r in rows} == want


def test_candle_widths_are_multiples(spark):
    none = spark.createDataFrame([], "partition int, offset long, tick_pos int, ticker string, ts timestamp, price double")
    with pytest.raises(ValueError):
        candles.candles(none, [60_000, 90_000])
    assert candles.candles(none).collect() == []


def test_repeated_records(spark, odd):
    want = Counter()
    for name in replay_report.LOGS:
        seen, copies = set(), set()
        for r in sorted(inputs.log(spark, odd, name).collect(), key=lambda r: (r.partition, r.offset)):
            at = (name, r.partition, _naive(r.log_time).replace(minute=0, second=0, microsecond=0))
            if (r.partition, r.offset) in copies:
                want[at, "copies"] += 1
                continue
            copies.add((r.partition, r.offset))
            want[at, "records"] += 1
            if r.key is not None and r.value is not None:
                content = (r.partition, bytes(r.key) if name == "snapshot_log" else r.key, r.value)
                want[at, "resent"] += content in seen
                seen.add(content)
    rows = replay_report.log_replay_report_job(spark, odd).collect()
    assert len(rows) == len({at for at, _ in want})
    for r in rows:
        at = (r.log, r.partition, _naive(r.hour))
        assert (r.n_records, r.n_copies, r.n_resent) == (want[at, "records"], want[at, "copies"], want[at, "resent"])


def test_resolutions_stand_alone(spark, sf001):
    def rows(found):
        return sorted((r.width_ms, r.ticker, r.window_start, r.label, len(r.captures), r.last_ts) for r in found.collect())

    every = rows(market.market_feed_resolutions_job(spark, sf001))
    assert {r[0] for r in every} == {1000, 60_000, 3_600_000}
    alone = rows(market.market_feed_resolutions_job(spark, sf001, [("1 minute", "1 minute")]))
    assert alone == [r for r in every if r[0] == 60_000]
    for bad in ([("1500 ms", "1 second")], [("1 minute", "1 second"), ("60 seconds", "1 second")], []):
        with pytest.raises(ValueError):
            market.market_feed_resolutions_job(spark, sf001, bad)
