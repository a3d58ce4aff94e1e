"""Event times from frame keys and window labels, and their text forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Receive time in a frame key: date, a literal T, time, 3 to 6 fraction digits,
# a space and UTC, e.g. ``2026-03-02T10:34:43.182059 UTC``.  The match may start
# anywhere in the key; the first one counts.
KEY_TIME_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3,6} UTC"
# The strict form: exactly three fraction digits (milliseconds).
KEY_TIME_PATTERN_MS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3} UTC"

# Key written for a frame's receive time.
KEY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS 'UTC'"
# Window label: the window END, e.g. ``2026-03-02:1731:00``.
LABEL_FORMAT = "yyyy-MM-dd:HHmm:ss"
LABEL_PATTERN = r"^\d{4}-\d{2}-\d{2}:\d{4}:\d{2}$"


def key_time_text(key: Column, precision: str = "fraction") -> Column:
    """The first receive-time text in a key (null when none)."""
    if precision not in ("fraction", "second"):
        raise ValueError(f"precision must be 'fraction' or 'second', not {precision!r}")
    pattern = KEY_TIME_PATTERN if precision == "fraction" else KEY_TIME_PATTERN_MS
    return F.regexp_substr(key, F.lit(pattern))


def key_time_from_text(m: Column, precision: str = "fraction") -> Column:
    """UTC timestamp of a matched key time text; null when it is not a valid date-time.

    ``fraction`` keeps all fraction digits; ``second`` cuts to the whole second.
    Evaluate on a materialized match column, as ``m`` is referenced several times.
    """

    def part(pos: int, n: int) -> Column:
        return F.substring(m, pos, n).try_cast("int")

    if precision == "fraction":
        frac = F.substring_index(F.substring_index(m, ".", -1), " ", 1)
        seconds = F.concat(F.substring(m, 18, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    else:
        seconds = part(18, 2).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC")
    )
    return F.when(part(18, 2) < 60, ts)


def key_event_time(key: Column, precision: str = "fraction") -> Column:
    """Event time of a frame key, as a UTC timestamp, or null.

    ``precision="fraction"`` accepts 3 to 6 fraction digits and keeps them all.
    ``precision="second"`` accepts exactly three digits and cuts the time to the
    whole second, the precision of the partition-time fallback.  A first match
    that is not a valid date-time gives null.  On large tables prefer
    :func:`with_key_time`, which runs the pattern once per row.
    """
    return key_time_from_text(key_time_text(key, precision), precision)


def with_key_time(df: DataFrame, key: str = "key", out: str = "ts", precision: str = "fraction") -> DataFrame:
    """Add the event time of each row's key, matching the key pattern once per row."""
    staged = df.withColumn("_key_time", key_time_text(F.col(key), precision))
    return staged.withColumn(out, key_time_from_text(F.col("_key_time"), precision)).drop("_key_time")


def format_key_time(ts: Column) -> Column:
    """Receive time as key text, ``yyyy-MM-ddTHH:mm:ss.SSS UTC`` (ms cut, not rounded)."""
    return F.date_format(ts, KEY_TIME_FORMAT)


def window_label(window_end: Column) -> Column:
    """Label of a window: its end in UTC as ``yyyy-MM-dd:HHmm:ss``."""
    return F.date_format(window_end, LABEL_FORMAT)


def label_time(label: Column) -> Column:
    """Time of a whole label ``yyyy-MM-dd:HHmm:ss`` (UTC), or null for any other text."""
    return F.when(label.rlike(LABEL_PATTERN), F.try_to_timestamp(label, F.lit(LABEL_FORMAT)))


def floor_time(ts: Column, width_ms: int) -> Column:
    """``ts`` rounded down to a whole multiple of ``width_ms`` since the epoch."""
    width_us = int(width_ms) * 1000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def add_ms(ts: Column, ms: int | Column) -> Column:
    """``ts`` plus a number of milliseconds."""
    ms_col = ms if isinstance(ms, Column) else F.lit(int(ms))
    return F.timestamp_micros(F.unix_micros(ts) + ms_col.cast("bigint") * F.lit(1000))




def parse_duration_ms(text: str | int) -> int:
    """Milliseconds of a duration given as ms or as text such as ``'1 minute'``."""
    if isinstance(text, int):
        return text
    units = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "min": 60_000, "minute": 60_000, "minutes": 60_000,
        "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
        "day": 86_400_000, "days": 86_400_000,
    }
    amount, unit = str(text).split()
    return int(float(amount) * units[unit.lower()])
