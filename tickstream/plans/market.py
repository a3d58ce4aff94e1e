"""The full application: decode frames once, then windows at one second and one
minute, and market snapshots of the minute windows.

Captures are written once and every later stage reads the written table, the
way the stages of a log-based pipeline share one capture log.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import parse_duration_ms
from tickstream.operators import sampling as so
from tickstream.operators.ordering import by_log_bucket
from tickstream.operators.snapshots import snapshots_of_windows
from tickstream.operators.windows import window_feed, with_stream_time
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import materialize, run_folder
from tickstream.sources import sinks

ARRIVAL = ("offset", "tick_pos")
#: Width and grace of each table of windows.
RESOLUTIONS = (("1 second", "1 second"), ("1 minute", "1 minute"), ("1 hour", "1 minute"))


def _frame_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))


def market_feed_outputs(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    """Run every output of the application under ``run``; return the written tables."""
    decoded = fl.decode_feed(inputs.frames(spark, data_dir))
    part = sinks.write_split(spark, fl.split_rows(decoded), f"{run}/frames")
    # Stream time is computed once, written, and serves both window widths.
    caps = part("capture").select(*fl.CAPTURE_COLUMNS)
    staged = materialize(with_stream_time(by_log_bucket(caps)), "timed_captures")
    seconds = sinks.write_and_read(spark, window_feed(staged, "1 second", "1 second", ARRIVAL), f"{run}/windows_1s")
    minutes = sinks.write_and_read(spark, window_feed(staged, "1 minute", "1 minute", ARRIVAL), f"{run}/windows_1m")
    snaps = sinks.write_and_read(spark, snapshots_of_windows(minutes, "1 minute", "1 minute"), f"{run}/snapshots_1m")
    return {"captures": caps, "windows_1s": seconds, "windows_1m": minutes, "snapshots_1m": snaps}


def market_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All outputs of the application; returns the minute snapshots."""
    return market_feed_outputs(spark, data_dir, run_folder(spark, "market_feed"))["snapshots_1m"]


def market_feed_resolutions_job(
    spark: SparkSession, data_dir: str, resolutions: Sequence[tuple[int | str, int | str]] = RESOLUTIONS
) -> DataFrame:
    """Decode frames once, then write the closed windows of each (width, grace) as a table
    of its own; returns all of them.  Widths are whole seconds, as window labels are."""
    widths = [parse_duration_ms(width) for width, _ in resolutions]
    if not widths or len(set(widths)) < len(widths) or any(w <= 0 or w % 1000 for w in widths):
        raise ValueError(f"resolutions need distinct widths of whole seconds: {list(resolutions)}")
    run = run_folder(spark, "market_feed_resolutions")
    part = sinks.write_split(spark, fl.split_rows(fl.decode_feed(inputs.frames(spark, data_dir))), f"{run}/frames")
    staged = materialize(with_stream_time(by_log_bucket(part("capture").select(*fl.CAPTURE_COLUMNS))), "timed_captures")
    tables = []
    for width, (_, grace) in zip(widths, resolutions, strict=True):
        windows = sinks.write_and_read(spark, window_feed(staged, width, grace, ARRIVAL), f"{run}/windows_{width}ms")
        tables.append(windows.select(F.lit(width).cast("bigint").alias("width_ms"), "*"))
    return reduce(DataFrame.union, tables)


def market_asset_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and captures in each minute market snapshot built from the raw frames."""
    caps = materialize(by_log_bucket(_frame_captures(spark, data_dir)))
    snaps = snapshots_of_windows(window_feed(caps, "1 minute", "1 minute", ARRIVAL))
    lists = F.map_values("captures")
    return snaps.select(
        "label",
        F.size("captures").alias("n_assets"),
        F.aggregate(lists, F.lit(0).cast("bigint"), lambda acc, l: acc + F.size(l)).alias("n_captures"),
    )


def second_windows_from_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode frames and collect one-second windows (grace 1 s); both written."""
    run = run_folder(spark, "second_windows_from_frames")
    caps = sinks.write_and_read(spark, _frame_captures(spark, data_dir), f"{run}/captures")
    wins = window_feed(materialize(by_log_bucket(caps)), "1 second", "1 second", ARRIVAL)
    return sinks.write_and_read(spark, wins, f"{run}/windows_1s")


def second_window_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second windows snapshotted with a one-minute snapshot window: one
    snapshot per second label."""
    caps = materialize(by_log_bucket(_frame_captures(spark, data_dir)))
    return snapshots_of_windows(window_feed(caps, "1 second", "1 second", ARRIVAL), "1 minute", "1 minute")


def sampled_frame_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling requests run directly on the captures of the raw frames."""
    caps = _frame_captures(spark, data_dir)
    specs = inputs.sample_specs(spark, data_dir)
    return so.sample_captures(caps, specs, ARRIVAL).select("spec_id", "ticker", "bucket_start", "captures")
