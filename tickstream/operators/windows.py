"""Per-ticker event-time windows: lateness, closing and ordered capture lists.

The rules follow a keyed stream with a grace period:

* stream time of a record is the greatest event time seen in its log
  partition up to and including its offset, across all tickers;
* a capture is *late*, and left out, when its window end plus grace is at or
  before that stream time;
* a window is *closed*, and final, when its end plus grace is at or before the
  greatest event time of the whole input.  Clock time never closes a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.times import add_ms, parse_duration_ms, window_label
from tickstream.operators.event_time import assign_windows
from tickstream.operators.ordering import DEFAULT_BUCKET_WIDTH, ordered_collect, running_max


def greatest_time(df: DataFrame, ts: str = "ts") -> Column:
    """The greatest ``ts`` of ``df`` as a scalar subquery, usable in any expression."""
    return df.agg(F.max(ts)).scalar()


def mark_late(
    captures: DataFrame,
    width: int | str,
    grace: int | str,
    ts: str = "ts",
    width_buckets: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``stream_time`` and ``late``."""
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    # A stream time computed once (see with_stream_time) serves every width.
    if "stream_time" in captures.columns:
        df = captures
    else:
        df = with_stream_time(captures, ts, width_buckets)
    df = assign_windows(df, width_ms, ts)
    return df.withColumn("late", add_ms(F.col("window_end"), grace_ms) <= F.col("stream_time"))


def with_stream_time(captures: DataFrame, ts: str = "ts", width_buckets: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``stream_time``: the greatest ``ts`` of the log partition up to and
    including each record's offset."""
    return running_max(captures, ts, "stream_time", inclusive=True, width=width_buckets)


def is_closed(window_end: Column, grace_ms: int, until: Column) -> Column:
    return add_ms(window_end, grace_ms) <= until


def collect_windows(
    captures: DataFrame,
    order: Sequence[str] = ("offset",),
    event_order: bool = False,
    n_col: str | None = "n",
) -> DataFrame:
    """One row per ``ticker, window_start``: ``window_end``, ``captures`` (``ts,
    price``) in arrival order (log partition, then ``order``), copies counted
    once and re-sent records kept, ``n`` and ``last_ts`` (the greatest time).

    With ``event_order`` the lists are sorted by time, ties by arrival order.
    Input needs ``window_start``/``window_end`` (see ``assign_windows``).
    """
    order = list(order)
    if event_order:
        # Chunks hold (ts, partition, order..., price); sorting the merged list
        # by that struct orders it by time, ties by arrival.
        wins = ordered_collect(
            captures, ["ticker", "window_start", "window_end"], [],
            ["ts", "partition"] + order + ["price"], "_caps",
        )
        wins = wins.withColumn(
            "captures",
            F.transform(
                F.array_sort("_caps"),
                lambda c: F.struct(c["ts"].alias("ts"), c["price"].alias("price")),
            ),
        ).drop("_caps")
    else:
        wins = ordered_collect(
            captures, ["ticker", "window_start", "window_end"], order, ["ts", "price"], "captures"
        )
    if n_col:
        wins = wins.withColumn(n_col, F.size("captures"))
    if event_order:
        return wins.withColumn("last_ts", F.element_at("captures", -1)["ts"])
    return wins.withColumn("last_ts", F.array_max(F.transform("captures", lambda c: c["ts"])))


def window_feed(
    captures: DataFrame,
    width: int | str = "1 minute",
    grace: int | str = "1 minute",
    order: Sequence[str] = ("offset",),
    closed_only: bool = True,
    width_buckets: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Collect each ticker's kept captures per window; by default emit closed
    windows only.  Columns: ``label, window_start, window_end, ticker,
    captures, last_ts``."""
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    marked = mark_late(captures, width_ms, grace_ms, width_buckets=width_buckets)
    kept = marked.filter(~F.col("late"))
    if closed_only:
        kept = kept.filter(is_closed(F.col("window_end"), grace_ms, greatest_time(captures)))
    wins = collect_windows(kept, order=order, n_col=None)
    return wins.select(
        window_label(F.col("window_end")).alias("label"),
        "window_start", "window_end", "ticker", "captures", "last_ts",
    )


def drop_late(
    captures: DataFrame, width: int | str = "1 minute", grace: int | str = "1 minute",
    width_buckets: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Captures that are not late (see :func:`mark_late`)."""
    return mark_late(captures, width, grace, width_buckets=width_buckets).filter(~F.col("late"))


def closed_windows(
    captures: DataFrame, width: int | str = "1 minute", grace: int | str = "1 minute"
) -> DataFrame:
    """One row per ticker and window holding a capture, with ``closed``: whether
    the window end plus grace has been reached by the greatest event time of the
    input.  Only closed windows are final."""
    grace_ms = parse_duration_ms(grace)
    wins = assign_windows(captures, width).select("ticker", "window_start", "window_end").distinct()
    return wins.withColumn("closed", is_closed(F.col("window_end"), grace_ms, greatest_time(captures)))
