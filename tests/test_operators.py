"""Operators on small rows built by the tests, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickstream.functions.times import label_time, window_label
from tickstream.operators import sampling
from tickstream.operators.frames import decode_frames, explode_ticks, filter_channel
from tickstream.operators.ordering import ordered_collect, running_max
from tickstream.operators.snapshots import merge_windows
from tickstream.operators.windows import mark_late, window_feed
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.wire import (
    decode_capture_log, decode_snapshot_log, decode_window_log, export_captures, export_snapshots,
    export_windows,
)

T0 = dt.datetime(2021, 2, 20, 17, 30, 43, 182000)


def test_running_max_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for p in range(3):
        for o in range(400):
            v = None if rng.random() < 0.2 else rng.randint(0, 1000)
            rows.append((p, o, v))
            if rng.random() < 0.05:
                rows.append((p, o, v))  # a copy of the record
    df = spark.createDataFrame(rows, "partition int, offset bigint, v int")
    for inclusive in (True, False):
        got = running_max(df, "v", "m", inclusive=inclusive, width=4).select("partition", "offset", "m").distinct()
        got = {(r.partition, r.offset): r.m for r in got.collect()}
        for p, o, _ in rows:
            seen = [v for pp, oo, v in rows if pp == p and (oo <= o if inclusive else oo < o) and v is not None]
            assert got[(p, o)] == (max(seen) if seen else None)


def test_ordered_collect_hot_group(spark):
    # One hot group spread over several partitions and buckets, with copies.
    rows = [(p, o, "hot", float(o * 10 + p)) for p in range(3) for o in range(0, 200, 3)]
    rows += [(0, 5, "cold", 1.0), (0, 5, "cold", 1.0), (1, 2, "cold", 2.0)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, g string, x double")
    out = ordered_collect(df.withColumn("_bucket", F.floor(F.col("offset") / 16)), ["g"], ["offset"], ["x"], "xs")
    got = {r.g: list(r.xs) for r in out.collect()}
    want_hot = [x for p, o, g, x in sorted(set(rows)) if g == "hot"]
    assert got["hot"] == want_hot
    assert got["cold"] == [1.0, 2.0]


def _captures(spark, rows):
    return spark.createDataFrame(
        [(0, i, t, T0 + dt.timedelta(seconds=s), p) for i, (t, s, p) in enumerate(rows)],
        "partition int, offset bigint, ticker string, ts timestamp, price double",
    )


def test_window_closing_and_label(spark):
    # Three prices in one minute and one a minute later (width 1 min, grace 1 s).
    caps = _captures(spark, [("eurgbp", 0, 100.01), ("eurgbp", 1, 100.02), ("eurgbp", 2, 100.03), ("eurgbp", 62, 999.99)])
    rows = window_feed(caps, "1 minute", "1 second").collect()
    assert len(rows) == 1
    w = rows[0]
    assert w.label == "2021-02-20:1731:00"
    assert [c.price for c in w.captures] == [100.01, 100.02, 100.03]
    assert w.last_ts == T0 + dt.timedelta(seconds=2)
    everything = window_feed(caps, "1 minute", "1 second", closed_only=False).collect()
    assert sorted(r.label for r in everything) == ["2021-02-20:1731:00", "2021-02-20:1732:00"]


def test_lateness_rule(spark):
    base = dt.datetime(2021, 2, 20, 17, 30)
    times = [(0, "a", 43), (1, "a", 50), (2, "a", 10), (3, "b", 60.999), (4, "a", 59), (5, "b", 61), (6, "a", 59.5)]
    caps = spark.createDataFrame(
        [(0, o, t, base + dt.timedelta(seconds=s), 1.0) for o, t, s in times],
        "partition int, offset bigint, ticker string, ts timestamp, price double",
    )
    marked = {r.offset: r.late for r in mark_late(caps, "1 minute", "1 second").collect()}
    assert marked == {0: False, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    wins = window_feed(caps, "1 minute", "1 second", closed_only=False).filter("ticker = 'a'").collect()
    assert len(wins[0].captures) == 4


def test_capture_wire_round_trip(spark):
    caps = spark.createDataFrame(
        [(0, 0, 0, "125", dt.datetime(2021, 2, 20, 17, 30, 43, 182456), 0.10200002)],
        "partition int, offset bigint, tick_pos int, ticker string, ts timestamp, price double",
    )
    log = export_captures(caps)
    assert log.first().value == '{"timeStamp":1613842243182,"value":0.10200002}'
    back = decode_capture_log(log.select("partition", "offset", "key", "value")).first()
    assert (back.ticker, back.ts, back.price, back.reason) == ("125", T0, 0.10200002, None)


def test_capture_wire_dirty_values(spark):
    # Values made up for the test: each dirty form of a capture record.
    values = {
        '{"timeStamp":1613842243182,"value":1.5}': None,
        '{"value":"1.5","timeStamp":"1613842243182"}': None,
        '{"timeStamp":1613842243182.0,"value":1.5,"extra":[1]}': None,
        '{"timeStamp":1613842243182.5,"value":1.5}': "bad_timestamp",
        '{"timeStamp":1613842243182}': "bad_price",
        '{"timeStamp":1613842243182,"value":"NaN"}': "bad_price",
        '{"timeStamp":16138422': "rejected",
        '{"timeStamp":1613842243182,"value":1.5': "rejected",
        None: "null_value",
    }
    df = spark.createDataFrame([(0, i, "k", v) for i, v in enumerate(values)], "partition int, offset bigint, key string, value string")
    got = [r.reason for r in decode_capture_log(df).orderBy("offset").collect()]
    for reason, want in zip(got, values.values()):
        assert (reason is not None) if want == "rejected" else reason == want


def test_window_and_snapshot_wire_round_trip(spark):
    caps = [(T0, 0.001), (T0 + dt.timedelta(milliseconds=1), 0.002)]
    wins = spark.createDataFrame(
        [("eurusd", T0.replace(second=0, microsecond=0) + dt.timedelta(minutes=1), caps)],
        "ticker string, window_end timestamp, captures array<struct<ts:timestamp,price:double>>",
    )
    log = export_windows(wins).select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "key", "value")
    back = decode_window_log(log).first()
    assert back.label == "2021-02-20:1731:00" and back.reason is None
    assert [(c.ts, c.price) for c in back.captures] == caps
    snaps = spark.createDataFrame(
        [("2021-02-20:1731:00", dt.datetime(2021, 2, 20, 17, 31), {"eurusd": caps})],
        "label string, snap_window_start timestamp, captures map<string,array<struct<ts:timestamp,price:double>>>",
    )
    slog = export_snapshots(snaps)
    key = bytes(slog.first().key)
    assert key == b"2021-02-20:1731:00" + bytes.fromhex("00000177c07ea020")
    back = decode_snapshot_log(slog.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "key", "value")).first()
    assert back.label == "2021-02-20:1731:00" and back.snap_window_start == dt.datetime(2021, 2, 20, 17, 31)
    assert [(c.ts, c.price) for c in back.captures["eurusd"]] == caps


def test_labels(spark):
    df = spark.createDataFrame(
        [("2021-02-20:1731:00",), ("2021-02-20:1731",), ("2021-02-20-1731:00",), (None,), ("2021-02-30:1731:00",)],
        "label string",
    )
    got = [r.t for r in df.select(label_time(F.col("label")).alias("t")).collect()]
    assert got == [dt.datetime(2021, 2, 20, 17, 31), None, None, None, None]
    end = spark.createDataFrame([(dt.datetime(2021, 2, 21, 0, 0),)], "e timestamp")
    assert end.select(window_label(F.col("e"))).first()[0] == "2021-02-21:0000:00"


def test_merge_windows_keeps_order_and_repeats(spark):
    a = [(T0, 0.001)] * 10
    b = [(T0 + dt.timedelta(milliseconds=1), 0.002)] * 9
    rows = [(0, 0, "L", "eurusd", a), (0, 1, "L", "eurusd", b), (0, 1, "L", "eurusd", b), (0, 2, "L", "gbpusd", [])]
    df = spark.createDataFrame(rows, "partition int, offset bigint, label string, ticker string, captures array<struct<ts:timestamp,price:double>>")
    got = {r.ticker: (len(r.captures), r.captures[-1].price if r.captures else None, r.n_records) for r in merge_windows(df).collect()}
    assert got == {"eurusd": (19, 0.002, 2), "gbpusd": (0, None, 1)}


def test_sampling_specs(spark):
    base = dt.datetime(2021, 2, 20)
    caps = spark.createDataFrame(
        [
            (0, 0, "125", base.replace(hour=9, minute=4, second=59, microsecond=999000), 1.0),
            (0, 1, "125", base.replace(hour=9, minute=5), 2.0),
            (0, 2, "126", base.replace(hour=9, minute=6), 3.0),
            (0, 3, "125", base.replace(hour=9, minute=14, second=59, microsecond=999000), 4.0),
            (0, 4, "125", base.replace(hour=9, minute=15), 5.0),
            (0, 5, "125", base.replace(hour=9, minute=25), 6.0),
        ],
        "partition int, offset bigint, ticker string, ts timestamp, price double",
    )
    specs = spark.createDataFrame(
        [
            ("s1", ["125", None, "125"], "09:05", "09:25", 600000, base.date()),
            ("s2", [" 125"], "09:05", "09:25", 600000, None),
            ("s3", ["125"], "09:25", "09:05", 600000, None),
            ("s4", ["125"], "9:5", "09:25", 600000, None),
        ],
        "spec_id string, assets array<string>, session_start string, session_end string, interval_ms bigint, session_date date",
    )
    got = {(r.spec_id, r.bucket_start): [c.price for c in r.captures] for r in sampling.sample_captures(caps, specs).collect()}
    assert got == {("s1", base.replace(hour=9, minute=5)): [2.0, 4.0], ("s1", base.replace(hour=9, minute=15)): [5.0]}
    rejected = {r.spec_id: r.reason for r in sampling.rejected_specs(specs).collect()}
    assert rejected == {"s3": "end_not_after_start", "s4": "bad_session_time"}


def test_idempotent_append(spark):
    path = f"{run_folder(spark, 'append_test')}/captures"
    rows = spark.createDataFrame(
        [(0, 0, 0, "1", T0, 1.0), (0, 1, 0, "2", T0, 2.0)],
        "partition int, offset bigint, tick_pos int, ticker string, ts timestamp, price double",
    ).withColumn("day", F.to_date("ts"))
    keys = ["partition", "offset", "tick_pos"]
    sinks.append_new_rows(spark, rows, path, keys)
    sinks.append_new_rows(spark, rows, path, keys)
    assert spark.read.parquet(path).count() == 2
    more = rows.withColumn("offset", F.col("offset") + 10)
    sinks.append_new_rows(spark, more.unionByName(rows), path, keys)
    assert spark.read.parquet(path).count() == 4


def test_fail_fast_names_the_record(spark):
    import pytest
    from pyspark.errors import PySparkException

    from tickstream.plans.flatten import captures_of, validate_frames

    # A frame made up for the test, with a price that is not a number.
    bad = '[1002,null,[125,"abc","0.11","0.09","0.01","10.5","99.5",0,"0.12","0.08",0,0]]'
    frames = spark.createDataFrame(
        [(3, 17, "2021-02-20T17:30:43.182 UTC", bad)], "partition int, offset bigint, key string, value string"
    )
    with pytest.raises(PySparkException, match="partition 3, offset 17"):
        captures_of(validate_frames(frames, on_error="fail")).collect()
    assert captures_of(validate_frames(frames)).count() == 0


def test_summarize_snapshots(spark):
    from tickstream.operators.snapshots import summarize_snapshots

    caps = [(T0, 1.0), (T0, 2.0)]
    snaps = spark.createDataFrame(
        [("L1", {"a": caps, "b": caps[:1]}), ("L2", {})],
        "label string, captures map<string,array<struct<ts:timestamp,price:double>>>",
    )
    got = {r.label: (r.n_assets, r.n_captures) for r in summarize_snapshots(snaps).collect()}
    assert got == {"L1": (2, 3), "L2": (0, 0)}


def test_read_log_rejects_misfit_files(spark):
    import pytest

    from tickstream.sources.logs import SchemaMismatch, read_log

    folder = run_folder(spark, "misfit_test")
    good = spark.createDataFrame(
        [(0, 1, "k", "v", T0)], "partition int, offset bigint, key string, value string, log_time timestamp"
    )
    good.write.parquet(f"{folder}/good")
    assert read_log(spark, f"{folder}/good").count() == 1
    good.withColumn("offset", F.col("offset").cast("string")).write.parquet(f"{folder}/bad_type")
    with pytest.raises(SchemaMismatch, match="offset"):
        read_log(spark, f"{folder}/bad_type")
    good.drop("log_time").write.parquet(f"{folder}/missing")
    with pytest.raises(SchemaMismatch, match="log_time"):
        read_log(spark, f"{folder}/missing")


def test_payloads_are_parsed_once_for_their_ticks(spark, capsys):
    tick = '[28,"0.5","0.6","0.4","0.1","2.0","1.0",0,"0.7","0.3",0,0]'
    values = [f"[1002,null,{tick},{tick}]", f"[1003,null,{tick}]", "[1002,null," + " " * 50 + "]", "no array", None]
    frames = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    ticks = explode_ticks(filter_channel(decode_frames(frames)))
    ticks.explain()
    assert capsys.readouterr().out.count("from_json") == 1
    assert sorted((r.offset, r.tick_pos, r.tick) for r in ticks.collect()) == [(0, 0, tick), (0, 1, tick)]
