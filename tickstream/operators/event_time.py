"""Event time: from frame keys, from window labels, and the partition-time fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import (
    floor_time, label_time, with_key_time, parse_duration_ms, window_label, add_ms,
)
from tickstream.operators.ordering import DEFAULT_BUCKET_WIDTH, running_max

MINUTE_MS = 60_000


def event_time_from_key(frames: DataFrame, precision: str = "fraction", out: str = "ts") -> DataFrame:
    """Add the event time found in each frame's key (null when there is none)."""
    return with_key_time(frames, out=out, precision=precision)


def fill_event_time(
    frames: DataFrame,
    own: str = "own_ts",
    out: str = "ts",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Give frames without an own time the greatest own time among earlier records
    (smaller offset) of the same log partition; add ``filled``.

    Frames with no own time and no earlier timed record get a null ``out``.
    Copies of a record share its offset, so they never fill each other.
    """
    prior = running_max(frames, own, "_prior_ts", inclusive=False, width=width)
    return prior.withColumns(
        {
            out: F.coalesce(F.col(own), F.col("_prior_ts")),
            "filled": F.col(own).isNull() & F.col("_prior_ts").isNotNull(),
        }
    ).drop("_prior_ts")


def assign_windows(df: DataFrame, width: int | str = MINUTE_MS, ts: str = "ts") -> DataFrame:
    """Tumbling event-time windows aligned to the epoch: add ``window_start`` and
    ``window_end`` (end exclusive; a time on a boundary starts the new window)."""
    width_ms = parse_duration_ms(width)
    start = floor_time(F.col(ts), width_ms)
    return df.withColumn("window_start", start).withColumn(
        "window_end", add_ms(F.col("window_start"), width_ms)
    )


def label_windows(df: DataFrame, window_end: str = "window_end", out: str = "label") -> DataFrame:
    """Label each window by its end in UTC, ``yyyy-MM-dd:HHmm:ss``."""
    return df.withColumn(out, window_label(F.col(window_end)))


def event_time_from_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``snap_time`` (the whole label read as UTC, else null),
    ``snap_window_start`` (its minute) and ``valid``."""
    t = label_time(F.col(label))
    return df.withColumns(
        {
            "snap_time": t,
            "snap_window_start": floor_time(t, MINUTE_MS),
            "valid": t.isNotNull(),
        }
    )
