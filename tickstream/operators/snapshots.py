"""Market snapshots: merge stored windows per label and ticker, then build one
ticker-to-captures map per label.

A snapshot is not a roll-up: the label stays part of the key, so windows of one
second fed to a one-minute snapshot window still give one snapshot per label.
Tickers silent in a window are absent, never carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import add_ms, floor_time, label_time, parse_duration_ms
from tickstream.operators.ordering import DEFAULT_BUCKET_WIDTH, ordered_collect, running_max
from tickstream.operators.windows import greatest_time

MINUTE_MS = 60_000


def merge_windows(records: DataFrame, group: tuple[str, ...] = ("label", "ticker")) -> DataFrame:
    """Concatenate the capture lists of records with the same label and ticker in
    (partition, offset) order, each list whole and in its own order, repeats
    kept; copies of one record count once.  Adds ``n_records``."""
    return ordered_collect(
        records, list(group), ["offset"], ["captures"], "captures",
        flatten_lists=True, extra=[F.sum("_n").cast("int").alias("n_records")],
    )


def build_snapshots(merged: DataFrame, key: tuple[str, ...] = ("label",)) -> DataFrame:
    """One row per label: ``captures`` = map from each ticker with a window under
    the label to its list, and ``n_assets``.  Requires one row per label and
    ticker (see :func:`merge_windows`)."""
    return merged.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "captures"))).alias("captures")
    ).withColumn("n_assets", F.size("captures"))


def snapshot_feed(
    records: DataFrame,
    width: int | str = "1 minute",
    grace: int | str = "1 minute",
    closed_only: bool = True,
    width_buckets: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Snapshots of stored label-keyed windows (``partition, offset, label,
    snap_time, ticker, captures``).

    The snapshot window is the epoch-aligned window of ``width`` holding the
    label time.  A record is late when its snapshot window end plus grace is at
    or before the greatest label time of its log partition up to its offset; a
    snapshot is emitted once its window end plus grace is at or before the
    greatest label time of the input.
    """
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    df = running_max(records, "snap_time", "stream_time", inclusive=True, width=width_buckets)
    df = df.withColumn("snap_window_start", floor_time(F.col("snap_time"), width_ms))
    closes_at = add_ms(F.col("snap_window_start"), width_ms + grace_ms)
    kept = df.filter(closes_at > F.col("stream_time"))
    if closed_only:
        kept = kept.filter(closes_at <= greatest_time(records, "snap_time"))
    merged = merge_windows(kept, ("label", "snap_time", "snap_window_start", "ticker"))
    return build_snapshots(merged, ("label", "snap_time", "snap_window_start")).drop("n_assets")


def late_records(
    records: DataFrame,
    width: int | str = "1 minute",
    grace: int | str = "1 minute",
    width_buckets: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Records that :func:`snapshot_feed` drops as late, with ``stream_time``."""
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    df = running_max(records, "snap_time", "stream_time", inclusive=True, width=width_buckets)
    closes_at = add_ms(floor_time(F.col("snap_time"), width_ms), width_ms + grace_ms)
    return df.filter(closes_at <= F.col("stream_time"))


def snapshots_of_windows(
    windows: DataFrame,
    width: int | str = "1 minute",
    grace: int | str = "1 minute",
) -> DataFrame:
    """Snapshots of closed windows taken in order of window end, so none is late:
    group by label, keep a label once its snapshot window end plus grace is at or
    before the greatest label.  Columns ``label, snap_time, snap_window_start,
    captures``."""
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    staged = windows.withColumn("snap_time", label_time(F.col("label"))).withColumn(
        "snap_window_start", floor_time(F.col("snap_time"), width_ms)
    )
    newest = staged.agg(F.max("snap_time")).scalar()
    closed = staged.filter(add_ms(F.col("snap_window_start"), width_ms + grace_ms) <= newest)
    return build_snapshots(closed, ("label", "snap_time", "snap_window_start")).drop("n_assets")


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Assets and captures in each snapshot of a snapshot table."""
    return snapshots.select(
        "*",
        F.size("captures").alias("n_assets"),
        F.aggregate(F.map_values("captures"), F.lit(0).cast("bigint"), lambda acc, l: acc + F.size(l)).alias("n_captures"),
    )
