"""Jobs over the ticker-keyed capture log: decoding, windows, lateness and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import window_label
from tickstream.operators import sampling as so
from tickstream.operators.event_time import assign_windows
from tickstream.operators.snapshots import snapshots_of_windows
from tickstream.operators.windows import (
    closed_windows, collect_windows, greatest_time, is_closed, mark_late, window_feed,
)
from tickstream.operators.ordering import BUCKET, keep_where
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.wire import export_windows

CAPTURE_RECORD = ["partition", "offset", "ticker", "ts", "price"]


def import_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed captures of the capture log; undecodable records go to quarantine."""
    run = run_folder(spark, "import_captures")
    decoded = inputs.decoded_capture_log(spark, data_dir, bucketed=False)
    sinks.quarantine(
        keep_where(decoded, F.col("reason").isNotNull()).select("partition", "offset", "reason", "key", "value"),
        f"{run}/quarantine",
    )
    return keep_where(decoded, F.col("reason").isNull()).select(*CAPTURE_RECORD)


def window_log_feed_job(spark: SparkSession, data_dir: str, width: str, grace: str) -> DataFrame:
    """Closed per-ticker windows of the capture log, written with a quarantine."""
    run = run_folder(spark, "window_feed")
    caps, rejected = inputs.capture_log_split(spark, data_dir)
    sinks.quarantine(rejected, f"{run}/quarantine")
    return sinks.write_and_read(spark, window_feed(caps, width, grace), f"{run}/windows")


def window_minutes_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_log_feed_job(spark, data_dir, "1 minute", "1 minute")


def window_seconds_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_log_feed_job(spark, data_dir, "1 second", "1 second")


def window_standalone_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_log_feed_job(spark, data_dir, "1 minute", "5 seconds")


def assign_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = inputs.capture_log_captures(spark, data_dir, bucketed=False)
    return assign_windows(caps, "1 minute").select("partition", "offset", "ticker", "ts", "window_start", "window_end")


def label_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = assign_windows(inputs.capture_log_captures(spark, data_dir, bucketed=False), "1 minute")
    return caps.select("partition", "offset", "ticker", "window_start", window_label(F.col("window_end")).alias("label"))


def drop_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each capture late or kept; late ones are also written to a side table."""
    run = run_folder(spark, "drop_late")
    marked = mark_late(inputs.capture_log_captures(spark, data_dir), "1 minute", "1 minute")
    out = marked.dropDuplicates(["partition", BUCKET, "offset"]).select(
        "partition", "offset", "ticker", "ts", "stream_time", "late"
    )
    written = sinks.write_and_read(spark, out, f"{run}/marked")
    sinks.write_table(written.filter("late"), f"{run}/late_captures")
    return written


def closed_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return closed_windows(inputs.capture_log_captures(spark, data_dir, bucketed=False), "1 minute", "1 minute")


def collect_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = assign_windows(inputs.capture_log_captures(spark, data_dir), "1 minute")
    return collect_windows(caps).select("ticker", "window_start", "window_end", "captures", F.col("n").cast("int"), "last_ts")


def collect_windows_event_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = assign_windows(inputs.capture_log_captures(spark, data_dir), "1 minute")
    return collect_windows(caps, event_order=True).select(
        "ticker", "window_start", "window_end", "captures", F.col("n").cast("int"), "last_ts"
    )


def open_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows still open when the input ends, with the kept captures so far."""
    caps = inputs.capture_log_captures(spark, data_dir)
    marked = mark_late(caps, "1 minute", "1 minute").filter(~F.col("late"))
    still_open = marked.filter(~is_closed(F.col("window_end"), 60_000, greatest_time(caps)))
    return collect_windows(still_open, n_col=None).select("ticker", "window_start", "window_end", "captures")


def late_capture_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and window: late captures, and whether the window was emitted."""
    run = run_folder(spark, "late_capture_report")
    caps = inputs.capture_log_captures(spark, data_dir)
    marked = mark_late(caps, "1 minute", "1 minute").dropDuplicates(["partition", BUCKET, "offset"])
    sinks.write_table(
        marked.filter("late").select("partition", "offset", "ticker", "ts", "window_start", "stream_time"),
        f"{run}/late_captures",
    )
    closed = is_closed(F.col("window_end"), 60_000, greatest_time(caps))
    per_window = marked.groupBy("ticker", "window_start", "window_end").agg(
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.count(F.when(~F.col("late"), 1)).alias("n_kept"),
    )
    return per_window.filter(F.col("n_late") > 0).select(
        "ticker", "window_start", "n_late", ((F.col("n_kept") > 0) & closed).alias("emitted")
    )


def export_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wins = window_feed(inputs.capture_log_captures(spark, data_dir), "1 minute", "1 minute")
    return export_windows(wins).select("ticker", "window_start", "key", "value")


def capture_log_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute windows of the capture log, then minute market snapshots; both written."""
    run = run_folder(spark, "capture_log_snapshots")
    wins = sinks.write_and_read(
        spark, window_feed(inputs.capture_log_captures(spark, data_dir), "1 minute", "1 minute"), f"{run}/windows"
    )
    return sinks.write_and_read(spark, snapshots_of_windows(wins), f"{run}/snapshots")


def filter_assets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    caps = inputs.capture_log_captures(spark, data_dir, bucketed=False)
    return so.filter_assets(caps, inputs.sample_specs(spark, data_dir)).select("spec_id", *CAPTURE_RECORD)


def filter_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures inside each request's session; unusable requests are reported."""
    run = run_folder(spark, "filter_session")
    specs = inputs.sample_specs(spark, data_dir)
    sinks.write_table(so.rejected_specs(specs), f"{run}/rejected_specs")
    caps = inputs.capture_log_captures(spark, data_dir, bucketed=False)
    return so.filter_session(caps, specs).select("spec_id", "partition", "offset", "ts")


def sample_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled buckets per request and ticker; unusable requests are reported."""
    run = run_folder(spark, "sample_captures")
    specs = inputs.sample_specs(spark, data_dir)
    sinks.write_table(so.rejected_specs(specs), f"{run}/rejected_specs")
    caps = inputs.capture_log_captures(spark, data_dir)
    return so.sample_captures(caps, specs).select("spec_id", "ticker", "bucket_start", "captures")
