"""The market index, quoted spreads and price alerts against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tickstream.plans.frame_jobs import flatten_feed_job, tick_table_job
from tickstream.plans.market_measures import market_index_job, quoted_spreads_job
from tickstream.streaming.price_alerts import lowest_before, price_alerts_stream_job

ZERO = dt.datetime(1970, 1, 1)


def micros(time):
    return (time - ZERO) // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return sorted((r for r in flatten_feed_job(spark, sf001).collect() if r.price > 0), key=lambda r: (r.ts, r.partition, r.offset, r.tick_pos))


def test_index_is_the_mean_rise(spark, sf001, rows):
    base, latest, expected = {}, {}, {}
    minutes = defaultdict(list)
    for r in rows:
        minutes[r.ts.replace(second=0, microsecond=0)].append(r)
    for minute, own in sorted(minutes.items()):
        for r in own:
            base.setdefault(r.ticker, r.price)
            latest[r.ticker] = r.price
        expected[minute] = len(base), len({r.ticker for r in own}), sum(latest[t] / base[t] for t in base) / len(base)
    found = {r.minute: (r.n_tickers, r.n_active, r.index_value) for r in market_index_job(spark, sf001).collect()}
    assert {m: v[:2] for m, v in found.items()} == {m: v[:2] for m, v in expected.items()}
    assert all(found[m][2] == pytest.approx(v[2], rel=1e-12) for m, v in expected.items())


def test_spreads_are_weighted_by_time(spark, sf001):
    quotes = defaultdict(dict)
    for r in sorted(tick_table_job(spark, sf001).collect(), key=lambda r: (r.ts, r.partition, r.offset, r.tick_pos)):
        try:
            ask, bid = float(r.lowest_ask), float(r.highest_bid)
        except ValueError:
            continue
        if math.isfinite(ask) and math.isfinite(bid) and 0 < bid <= ask:
            quotes[r.pair_id][micros(r.ts)] = (ask - bid) / ((ask + bid) / 2)
    hour, time, total = 3_600_000_000, defaultdict(int), defaultdict(float)
    for pair, own in quotes.items():
        starts = sorted(own)
        for start, following in zip(starts, [*starts[1:], math.inf], strict=True):
            at, end = start, min(following, start + 600_000_000)
            while at < end:
                cut = min(end, (at // hour + 1) * hour)
                time[pair, at // hour] += cut - at
                total[pair, at // hour] += own[start] * (cut - at)
                at = cut
    found = {(r.pair_id, micros(r.hour) // hour): r for r in quoted_spreads_job(spark, sf001).collect()}
    assert {k: r.quoted_us for k, r in found.items()} == time
    assert all(found[k].avg_spread == pytest.approx(total[k] / time[k]) for k in time)


def test_lowest_values_of_any_range():
    draw = random.Random(1)
    values = np.array([draw.random() for _ in range(300)])
    first = np.maximum.accumulate([draw.randint(0, i) for i in range(300)])
    assert lowest_before(values, first).tolist() == [values[f : i + 1].min() for i, f in enumerate(first)]


@pytest.mark.parametrize("stops", [0, 2])
def test_alerts_do_not_depend_on_batches(spark, sf001, rows, stops):
    span, shown, late = 600_000_000, {}, set()
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        # Ticks of one frame have one time.
        shown[r.partition] = max(shown.get(r.partition, 0), micros(r.ts))
        if micros(r.ts) + span <= shown[r.partition]:
            late.add((r.partition, r.offset, r.tick_pos))
    kept, expected = defaultdict(list), set()
    for r in rows:
        if (r.partition, r.offset, r.tick_pos) not in late:
            kept[r.ticker].append((micros(r.ts), math.log(r.price), (r.partition, r.offset, r.tick_pos)))
    for own in kept.values():
        for time, price, key in own:
            near = [p for t, p, _ in own if time - span < t <= time]
            expected |= {(*key, d) for d, raised in (("up", price - min(near) >= 0.01), ("down", max(near) - price >= 0.01)) if raised}
    found = price_alerts_stream_job(spark, sf001, stops).collect()
    assert late and expected and len(found) == len(expected)
    assert {(r.partition, r.offset, r.tick_pos, r.direction) for r in found} == expected
