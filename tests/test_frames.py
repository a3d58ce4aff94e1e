"""Frame decoding checked against a plain-Python statement of the rules."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import frame_rules as R
from tickstream.operators import frames as fo
from tickstream.plans import frame_jobs, flatten as fl
from tickstream.plans import inputs


def _naive(ts):
    if ts is None or pd.isna(ts):
        return None
    return ts.replace(tzinfo=None) if hasattr(ts, "replace") else ts


def _raw(spark, folder):
    return inputs.frames(spark, folder).toPandas()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_validate_frames_matches_rules(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    statuses = frame_jobs.validate_frames_job(spark, folder)
    assert statuses.dtypes == [("partition", "int"), ("offset", "bigint"), ("status", "string"), ("rejected", "boolean")]
    rows = statuses.collect()
    assert all(r.rejected == (r.status in fo.REJECTED) for r in rows)
    got = {(r.partition, r.offset): r.status for r in rows}
    want = R.expected_statuses(_raw(spark, folder))
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:10]
    assert len(got) == len(want)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_flatten_feed_matches_rules(spark, folder_fixture, request):
    folder = request.getfixturevalue(folder_fixture)
    rows = frame_jobs.flatten_feed_job(spark, folder).collect()
    got = [(r.partition, r.offset, r.tick_pos, r.ticker, _naive(r.ts), r.price) for r in rows]
    assert len(got) == len(set(got)), "each capture once"
    want = R.expected_captures(_raw(spark, folder))
    assert set(got) == want


def test_small_frames(spark):
    # Frames made up for the test, covering each rule once.
    a = '[125,"0.10200002","0.11","0.09","0.01","10.5","99.5",0,"0.12","0.08",0,0]'
    b = '[126,"6.5","0.11","0.09","0.01","10.5","99.5",0,"0.12","0.08",0,0]'
    frozen = a.replace(',0,"0.12"', ',1,"0.12"')
    key = "2021-02-20T17:30:43.182 UTC"
    rows = [
        (0, 0, key, f"[1002,null,{a},{b}]"),
        (0, 1, key, f"log: [1002,null,{a}]"),
        (0, 2, key, f"[1002,null,{a}] junk"),
        (0, 3, key, f"[1002,null,{frozen}]"),
        (0, 4, key, "[1010]"),
        (0, 5, key, "[1002,1]"),
        (0, 6, key, "[1002,null,[1,1,1,1,0,1,1,0,1,1,0,0]]"),
        (0, 7, key, "x" * 20 + "[1002,null,[1,1,1,1,0,1,1,0,1,1,0,0]]"),
        (0, 8, key, f"[1003,null,{a}]"),
        (0, 9, key, "x" * 60),
        (0, 10, key, f"[1002,7,{a}]"),
        (0, 11, key, f"[1002,null,{a[:-5]}]]"),
        (0, 12, key, f'[1002,null,{a},{b.replace("6.5", "abc")}]'),
        (0, 13, key, f"[1002,null,{a}"),
        (0, 14, key, None),
        (0, 15, "33", f"[1002,null,{a}]"),
        (0, 16, key, f'[1002,null,{b.replace(chr(34) + "6.5" + chr(34), "6.5")}]'),
        (0, 17, key, f"[1002,null,{a}]\r\n\t "),
    ]
    frames = spark.createDataFrame(rows, "partition int, offset bigint, key string, value string").withColumn(
        "log_time", F.current_timestamp()
    )
    decoded = fl.decode_feed(frames)
    status = {r.offset: r.status for r in decoded.select("offset", "status").collect()}
    assert status == {
        0: "ok", 1: "ok", 2: "ok", 3: "ok", 4: "control", 5: "control", 6: "short",
        7: "short_payload", 8: "other_channel", 9: "no_array", 10: "second_not_null",
        11: "tick_length", 12: "bad_price", 13: "bad_json", 14: "null_value",
        15: "no_event_time", 16: "tick_type", 17: "ok",
    }
    caps = fl.captures_of(decoded).orderBy("offset", "tick_pos").collect()
    assert [(c.offset, c.tick_pos, c.ticker, c.price) for c in caps] == [
        (0, 0, "125", 0.10200002), (0, 1, "126", 6.5), (1, 0, "125", 0.10200002),
        (2, 0, "125", 0.10200002), (3, 0, "125", 0.10200002), (17, 0, "125", 0.10200002),
    ]
    ticks = fl.tick_rows_of(decoded).filter("offset = 3").collect()
    assert ticks[0].is_frozen is True and ticks[0].last_price == "0.10200002"
