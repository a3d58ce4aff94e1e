"""Correlations, moves, averages and quantiles of prices against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tickstream.plans import averages, correlations
from tickstream.plans.correlations import return_correlations
from tickstream.plans.frame_jobs import flatten_feed_job
from tickstream.plans.price_moves import price_moves, price_moves_job
from tickstream.schemas import CAPTURE_TABLE

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def captures(spark, sf001):
    return flatten_feed_job(spark, sf001)


@pytest.fixture(scope="module")
def rows(captures):
    return sorted(captures.collect(), key=lambda r: (r.ts, r.partition, r.offset, r.tick_pos))


def by_comparing_all(rows):
    closes = defaultdict(dict)
    for r in rows:
        if r.price > 0:
            closes[r.ticker][r.ts.replace(second=0, microsecond=0)] = math.log(r.price)
    found = {}
    for a in closes:
        for b in closes:
            shared = sorted(closes[a].keys() & closes[b].keys())
            if a < b and len(shared) >= 3:
                x, y = (np.diff([closes[t][m] for m in shared]) for t in (a, b))
                found[a, b] = len(x), None if np.ptp(x) == 0 or np.ptp(y) == 0 else float(np.corrcoef(x, y)[0, 1])
    return found


def alike(found, expected):
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    for k, (_, value) in expected.items():
        assert found[k][1] == (value if value is None else pytest.approx(value, abs=1e-7)), k


def test_correlations_equal_those_of_plain_returns(captures, rows):
    found = {(r.ticker_a, r.ticker_b): (r.n_returns, r.correlation) for r in return_correlations(captures).collect()}
    assert len(found) > 100
    alike(found, by_comparing_all(rows))


def test_correlations_join_stretches_and_groups(spark, monkeypatch):
    """Made-up prices over two days with gaps, in many groups of few tickers."""
    monkeypatch.setattr(correlations, "TICKERS", 3)
    draw, start = random.Random(8), dt.datetime(2026, 3, 2)
    made = []
    for t in range(10):
        price = 100.0
        for o in range(400):
            price = price if t == 9 else price * math.exp(draw.gauss(0, 0.01))
            made.append((0, t * 1000 + o, 0, str(t), start + dt.timedelta(minutes=draw.randrange(2880)), price if o % 50 else 0.0))
    table = spark.createDataFrame(made, CAPTURE_TABLE)
    found = {(r.ticker_a, r.ticker_b): (r.n_returns, r.correlation) for r in return_correlations(table).collect()}
    assert found["0", "9"][1] is None
    alike(found, by_comparing_all(sorted(table.collect(), key=lambda r: (r.ts, r.partition, r.offset))))
    assert return_correlations(table.limit(0)).collect() == []


def expected_moves(rows, windows):
    last = {}
    for w in windows:
        for i, c in enumerate(w.captures):
            key = (c.ts, w.partition, w.offset, i)
            if key >= last.get((w.ticker, w.window_end), (key,))[0]:
                last[w.ticker, w.window_end] = key, c.price
    ends = defaultdict(list)
    for ticker, end in sorted(last):
        ends[ticker].append(end)
    found = []
    for r in rows:
        at = bisect.bisect_right(ends[r.ticker], r.ts)
        end = ends[r.ticker][at - 1] if at else None
        price = last[r.ticker, end][1] if at else None
        found.append((r.partition, r.offset, r.tick_pos, r.ticker, r.ts, r.price, end, price, r.price / price if price else None))
    return sorted(found, key=str)


def test_moves_of_one_hot_ticker(spark):
    """Made-up prices of one ticker over days, with windows that are far apart, repeated, empty or at 0."""
    draw, start = random.Random(6), dt.datetime(2026, 3, 2)
    made = [(0, o, 0, "A", start + dt.timedelta(seconds=draw.randrange(400_000)), float(o)) for o in range(3000)]
    ends = [start + dt.timedelta(minutes=draw.randrange(6000)) for _ in range(60)]
    stored = [(0, i, "A" if i % 9 else "B", e, [(e, float(i % 7))] * (i % 5)) for i, e in enumerate(ends + ends[:9])]
    captures = spark.createDataFrame(made, CAPTURE_TABLE)
    windows = spark.createDataFrame(stored, "partition int, offset long, ticker string, window_end timestamp, captures array<struct<ts:timestamp,price:double>>")
    assert sorted([tuple(r) for r in price_moves(captures, windows).collect()], key=str) == expected_moves(captures.collect(), windows.collect())


def test_averages_of_the_past_hour(spark, captures, rows):
    found = {(r.ticker, r.window_end): (r.n_prices, r.avg_price) for r in averages.moving_averages(captures).collect()}
    prices = defaultdict(list)
    for r in rows:
        end = r.ts.replace(second=0, microsecond=0)
        for m in range(1, 61):
            prices[r.ticker, end + dt.timedelta(minutes=m)].append(r.price)
    assert {k: n for k, (n, _) in found.items()} == {k: len(v) for k, v in prices.items()}
    assert all(found[k][1] == pytest.approx(sum(v) / len(v)) for k, v in prices.items())


def test_quantiles_stay_within_their_error(spark, sf001, rows):
    prices = defaultdict(list)
    for r in rows:
        hour = r.ts.replace(minute=0, second=0, microsecond=0)
        prices[3_600_000, r.ticker, hour].append(r.price)
        prices[86_400_000, r.ticker, hour.replace(hour=0)].append(r.price)
    found = averages.price_quantiles_job(spark, sf001).collect()
    assert {(r.width_ms, r.ticker, r.window_start): r.n_prices for r in found} == {k: len(v) for k, v in prices.items()}
    for r in found:
        own = sorted(prices[r.width_ms, r.ticker, r.window_start])
        assert own[0] <= r.p05 <= r.p50 <= r.p95 <= own[-1]
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert bisect.bisect_left(own, value) <= (q + 0.01) * len(own) and bisect.bisect_right(own, value) >= (q - 0.01) * len(own)


def test_merged_quantiles_of_many_prices(spark):
    made = spark.range(200_000).selectExpr("'A' ticker", "timestamp_seconds(1772409600 + id % 86400) ts", "double(id * 7919 % 200000) price")
    (row,) = averages.price_quantiles(averages.minute_sketches(made), 1440).collect()
    assert row.n_prices == 200_000
    assert all(abs(v / 200_000 - q) <= 0.01 for v, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)))
