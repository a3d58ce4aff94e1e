"""Sampling requests: a watch list of tickers, a daily session in UTC and a
bucket interval anchored at the session start.

Requests join captures on equality keys only - ticker and the hour of day the
capture falls in - so no request is paired with every capture; the date of a
dated request and the exact session bounds are then a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.ordering import ordered_collect

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
# Request tables are small; beyond this many join rows they are shuffled, not broadcast.
BROADCAST_ROW_LIMIT = 1_000_000

_TOD = r"^([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?$"


def time_of_day_ms(text: Column) -> Column:
    """``HH:mm`` or ``HH:mm:ss`` as ms since midnight, null when malformed."""
    h = F.regexp_extract(text, _TOD, 1).try_cast("int")
    m = F.regexp_extract(text, _TOD, 2).try_cast("int")
    s_text = F.regexp_extract(text, _TOD, 3)
    s = F.when(s_text == "", F.lit(0)).otherwise(s_text.try_cast("int"))
    ok = text.rlike(_TOD) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, ((h * 3600 + m * 60 + s) * 1000).cast("bigint"))


def parse_specs(specs: DataFrame) -> DataFrame:
    """Add ``start_ms``, ``end_ms`` (times of day), ``day_ms`` (epoch ms of the
    session date, null for every day) and ``reason`` (null when usable)."""
    staged = specs.withColumns(
        {
            "start_ms": time_of_day_ms(F.col("session_start")),
            "end_ms": time_of_day_ms(F.col("session_end")),
            "day_ms": F.unix_millis(F.col("session_date").cast("timestamp")),
        }
    )
    reason = (
        F.when(F.col("start_ms").isNull() | F.col("end_ms").isNull(), "bad_session_time")
        .when(F.col("end_ms") <= F.col("start_ms"), "end_not_after_start")
    )
    return staged.withColumn("reason", reason)


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Requests that can select nothing, with the reason."""
    return parse_specs(specs).filter(F.col("reason").isNotNull()).select("spec_id", "reason")


def _bounded(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when its row count is checked to be within ``limit``."""
    return F.broadcast(small) if small.count() <= limit else small


def _with_time_keys(captures: DataFrame) -> DataFrame:
    ms = F.unix_millis("ts")
    return captures.withColumns(
        {"_tod": F.pmod(ms, F.lit(DAY_MS)), "_hour": (F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")}
    ).withColumn("_day_ms", ms - F.col("_tod"))


def _spec_hours(specs: DataFrame) -> DataFrame:
    good = parse_specs(specs).filter(F.col("reason").isNull())
    hours = F.sequence(
        (F.col("start_ms") / HOUR_MS).cast("int"), ((F.col("end_ms") - 1) / HOUR_MS).cast("int")
    )
    return good.withColumn("_hour", F.explode(hours))


def _session_join(captures: DataFrame, spec_hours: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Pair captures with the requests whose session holds them.

    One equi-join on the hour of day (and ``extra_keys``) against the small,
    size-checked table of request hours; the date (for dated requests) and the
    exact session bounds are then a filter.  Each capture is read once.
    """
    cols = ["spec_id", "start_ms", "end_ms", "day_ms", "interval_ms"] + [
        k for k in extra_keys if k not in ("_hour",)
    ]
    keys = [k for k in extra_keys if k != "_hour"]
    keyed = _with_time_keys(captures)
    joined = keyed.join(_bounded(spec_hours.select(*cols, "_hour")), keys + ["_hour"])
    in_session = (
        (F.col("day_ms").isNull() | (F.col("day_ms") == F.col("_day_ms")))
        & (F.col("_tod") >= F.col("start_ms"))
        & (F.col("_tod") < F.col("end_ms"))
    )
    return joined.filter(in_session)


def spec_assets(specs: DataFrame) -> DataFrame:
    """``spec_id, ticker`` for each distinct non-null asset of each request."""
    return specs.select(
        "spec_id", F.explode(F.array_distinct(F.filter("assets", lambda a: a.isNotNull()))).alias("ticker")
    )


def filter_assets(captures: DataFrame, specs: DataFrame) -> DataFrame:
    """Captures of the tickers on each request's watch list (exact match), one row
    per request and capture, with ``spec_id``."""
    return captures.join(_bounded(spec_assets(specs)), "ticker")


def filter_session(captures: DataFrame, specs: DataFrame) -> DataFrame:
    """Captures inside each usable request's daily session, ``[day + start, day +
    end)`` UTC, where day is the session date or, when null, each capture's date."""
    return _session_join(captures, _spec_hours(specs), [])


def sample_captures(
    captures: DataFrame, specs: DataFrame, order: tuple[str, ...] = ("offset",)
) -> DataFrame:
    """Per request, ticker and bucket ``[day + start + k * interval, ...)``: the
    captures (``ts, price``) in arrival order, repeats kept."""
    hours = _spec_hours(specs).filter(F.col("interval_ms") > 0)
    with_assets = hours.join(spec_assets(specs), "spec_id")
    paired = _session_join(captures, with_assets, ["ticker"])
    anchor = F.col("_day_ms") + F.col("start_ms")
    k = F.floor((F.unix_millis("ts") - anchor) / F.col("interval_ms"))
    bucketed = paired.withColumn(
        "bucket_start", F.timestamp_millis((anchor + k * F.col("interval_ms")).cast("bigint"))
    )
    return ordered_collect(
        bucketed, ["spec_id", "ticker", "bucket_start"], list(order), ["ts", "price"], "captures"
    )
