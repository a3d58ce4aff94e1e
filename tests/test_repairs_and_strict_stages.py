"""Repair of stored windows, and stages that stop at a rejected record."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickstream.operators.event_time import assign_windows
from tickstream.operators.windows import greatest_time, is_closed, mark_late
from tickstream.plans import capture_jobs, inputs, repairs, strict
from tickstream.schemas import LOG_SCHEMA
from tickstream.session import run_folder


def _windows(df):
    return {(r.ticker, r.window_start): r.asDict() for r in df.collect()}


def test_repaired_windows_hold_all_captures(spark, sf001):
    found = _windows(repairs.repair_windows_job(spark, sf001))
    captures = inputs.capture_log_captures(spark, sf001).dropDuplicates(["partition", "offset"])
    rows = assign_windows(captures, "1 minute").where(is_closed(F.col("window_end"), 60_000, greatest_time(captures))).collect()
    expected = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        expected.setdefault((r.ticker, r.window_start), []).append((r.ts, r.price))
    assert {k: [tuple(c) for c in w["captures"]] for k, w in found.items()} == expected
    assert all(w["last_ts"] == max(c.ts for c in w["captures"]) for w in found.values())
    n_late = mark_late(captures, "1 minute", "1 minute").where("late").count()
    assert sum(w["n_late"] for w in found.values()) == n_late > 0
    untouched = {k: {c: v for c, v in w.items() if c != "n_late"} for k, w in found.items() if not w["n_late"]}
    stored = _windows(capture_jobs.window_minutes_feed_job(spark, sf001))
    assert untouched and all(stored[k] == w for k, w in untouched.items())


def test_repairs_change_only_what_they_must(spark):
    """Made-up captures: the hour from 11:00 has a late one."""
    start = dt.datetime(2026, 3, 2, 10)
    minutes = [0, 1, 5, 70, 71, 75, 70, 200]
    rows = [(0, o, "A", start + dt.timedelta(minutes=m), float(o)) for o, m in enumerate(minutes)]
    captures = spark.createDataFrame(rows, "partition int, offset long, ticker string, ts timestamp, price double")
    path = f"{run_folder(spark, 'repair_test')}/windows"
    repairs.write_windows(repairs.window_feed(captures), path)

    def files():
        return {r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect()}

    before, rows_before = files(), _windows(repairs.read_windows(spark, path))

    # A run that fails while it builds the new windows leaves the old table.
    broken = captures.withColumn("price", F.when(F.col("offset") == 6, F.raise_error(F.lit("lost")).cast("double")).otherwise(F.col("price")))
    with pytest.raises(Exception, match="lost"):
        repairs.repair_windows(spark, broken, path)
    assert files() == before and _windows(repairs.read_windows(spark, path)) == rows_before

    assert repairs.repair_windows(spark, captures, path) == 1
    after = files()
    assert {f for f in before if "hour=2026-03-02-10" in f} <= after and after != before
    repaired = _windows(repairs.read_windows(spark, path))["A", start + dt.timedelta(minutes=70)]
    assert [c.price for c in repaired["captures"]] == [3.0, 6.0] and repaired["n_late"] == 1
    assert repairs.repair_windows(spark, captures, path) == 0 and files() == after


def test_each_strict_stage_succeeds_or_fails_by_itself(spark, sf001):
    found = {r.stage: r for r in strict.strict_stage_runs_job(spark, sf001).collect()}
    assert found.keys() == {"window", "snapshot"}
    for stage, split in (("window", inputs.capture_log_split), ("snapshot", inputs.window_log_split)):
        rejected = {(r.partition, r.offset) for r in split(spark, sf001)[1].collect()}
        if rejected:
            assert found[stage].failed and found[stage].n_written == 0 and (found[stage].partition, found[stage].offset) in rejected
        else:
            assert not found[stage].failed and found[stage].partition is None and found[stage].n_written > 0
    assert found["window"].failed


def test_a_clean_log_passes_while_another_fails(spark, sf001):
    """The capture log without its rejected records, beside a window log with a made-up label that is cut off."""
    data, run = run_folder(spark, "strict_test"), run_folder(spark, "strict_test")
    log = inputs.log(spark, sf001, "capture_log")
    rejected = inputs.capture_log_split(spark, sf001)[1].select("partition", "offset")
    log.join(rejected, ["partition", "offset"], "left_anti").write.parquet(f"{data}/capture_log.parquet")
    bad = spark.createDataFrame([(77, 5, "2026-03-02:1731", "{}", dt.datetime(2026, 3, 2))], LOG_SCHEMA)
    inputs.log(spark, sf001, "window_log").union(bad).write.parquet(f"{data}/window_log.parquet")
    found = {r.stage: r for r in strict.run_stages(spark, data, run).collect()}
    windows = capture_jobs.window_minutes_feed_job(spark, data).count()
    assert tuple(found["window"]) == ("window", False, None, None, windows) and windows > 0
    assert spark.read.parquet(f"{run}/window").count() == windows
    assert tuple(found["snapshot"])[1:] == (True, 77, 5, 0)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{run}/snapshot")
