"""Frame operators: filter, validate, decode and explode raw exchange frames.

Input frames carry ``partition, offset, key, value`` (and optionally
``log_time``).  Every operator here is narrow - a projection, filter or
generator - so decoding a frame log is one stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import frames as ff
from tickstream.operators.ordering import keep_where

# Validation outcomes, in the order they are tested; the first that applies wins.
STATUSES = [
    "null_value", "control", "short", "no_array", "bad_channel", "other_channel",
    "short_payload", "bad_json", "second_not_null", "tick_length", "tick_type",
    "bad_price", "no_event_time", "ok",
]
# Skipped frames are dropped quietly; rejected ones go to quarantine.
SKIPPED = ["control", "short", "other_channel", "short_payload"]
REJECTED = [
    "null_value", "no_array", "bad_channel", "bad_json", "second_not_null", "tick_length",
    "tick_type", "bad_price", "no_event_time",
]


def drop_control_frames(frames: DataFrame, value: str = "value") -> DataFrame:
    """Drop heartbeats (value contains ``[1010]``) and subscription acks (value is
    exactly ``[1002,1]``).  Null values stay, so that validation can report them."""
    v = F.col(value)
    return frames.filter(v.isNull() | ~ff.is_control(v))


def drop_short_frames(frames: DataFrame, limit: int = ff.SHORT_LIMIT, value: str = "value") -> DataFrame:
    """Keep values longer than ``limit`` characters, prefix and white space
    included; null values stay for validation."""
    v = F.col(value)
    return frames.filter(v.isNull() | (F.length(v) > F.lit(limit)))


def extract_payloads(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload``: the value from its first ``[``, trailing control and space
    characters removed."""
    return frames.withColumn("payload", ff.payload(F.col(value)))


def _ticker_ticks(payload: Column, channel: Column, elements: Column, limit: int) -> Column:
    is_ticker = (
        (channel == F.lit(ff.TICKER_CHANNEL))
        & (F.length(payload) > F.lit(limit))
        & elements.isNotNull()
        & (F.size(elements) >= 2)
        & F.get(elements, 1).isNull()
    )
    return F.when(is_ticker, ff.tick_texts(elements)).otherwise(F.array().cast("array<string>"))


def decode_frames(frames: DataFrame, limit: int = ff.SHORT_LIMIT) -> DataFrame:
    """Read each frame's channel and, for ticker frames, its ticks.

    Rows without an integer channel right after the payload's ``[`` are dropped.
    ``ticks`` holds each tick's JSON text in frame order for channel-1002 frames
    whose payload is longer than ``limit``, parses as an array and has a null
    second element; otherwise it is empty.
    """
    staged = extract_payloads(frames).withColumn("channel", ff.channel(F.col("payload")))
    staged = keep_where(staged, F.col("channel").isNotNull()).withColumn("_elements", ff.elements(F.col("payload")))
    return (
        staged.withColumn(
            "ticks",
            _ticker_ticks(F.col("payload"), F.col("channel"), F.col("_elements"), limit),
        )
        .withColumn("n_ticks", F.size("ticks"))
        .drop("_elements")
    )


def filter_channel(messages: DataFrame, channel: int = ff.TICKER_CHANNEL) -> DataFrame:
    """Keep messages of one channel (the ticker channel by default)."""
    return keep_where(messages, F.col("channel") == F.lit(channel))


def explode_ticks(messages: DataFrame) -> DataFrame:
    """One row per tick of each decoded message, in frame order: ``tick_pos``
    (0-based) and the tick's JSON text in ``tick``.

    For a bare column the optimizer would first filter messages by its size, and
    so parse each payload again, several times, below the projection that decodes it.
    """
    ticks = F.when(F.size("ticks") > 0, F.col("ticks"))
    return messages.select(
        *[c for c in messages.columns if c not in ("ticks",)],
        F.posexplode(ticks).alias("tick_pos", "tick"),
    )


def decode_ticks(ticks: DataFrame, tick: str = "tick", numeric: bool = True) -> DataFrame:
    """Map each tick's twelve positions to named fields.

    Ticks that are not 12 elements of the wire types are dropped.  With
    ``numeric`` the eight decimal texts become doubles (null when not a finite
    decimal number); otherwise they are kept exactly as sent.
    """
    t = F.col(tick)
    staged = ticks.withColumn("_parts", ff.split_tick(t))
    p = F.col("_parts")
    good = keep_where(staged, F.coalesce(F.size(p) == 12, F.lit(False)) & ff.tick_has_types(t))
    cols = {"pair_id": F.get(p, 0).try_cast("bigint")}
    for pos, name in ff.DECIMAL_POSITIONS:
        text = F.get(p, pos)
        cols[name] = ff.decimal_or_null(text) if numeric else text
    cols["is_frozen"] = F.get(p, 7).try_cast("decimal(38,0)") > F.lit(0)
    ordered = [
        "pair_id", "last_price", "lowest_ask", "highest_bid", "pct_change", "base_volume",
        "quote_volume", "is_frozen", "high_24h", "low_24h",
    ]
    return good.withColumns({k: cols[k] for k in ordered}).drop("_parts")




def classify_frames(
    frames: DataFrame,
    limit: int = ff.SHORT_LIMIT,
    event_time: Column | None = None,
    value: str = "value",
) -> DataFrame:
    """Validate every frame: add ``payload``, ``channel``, ``tick_texts`` (each
    tick's text), ``_fast`` (the payload took the fast path), ``status`` (the
    first of :data:`STATUSES` that applies) and ``rejected``.

    ``event_time`` is the column holding each frame's event time (``ts`` when
    not given); pass a non-null literal to validate frames that carry no time,
    such as recorded files.

    Each parse runs once per frame or tick: the payload, its elements and the
    split ticks are materialized as columns before the checks read them.
    Compact, plainly typed ticker payloads (nearly all of a feed) match one
    regular expression that proves them well-formed; their ticks are cut out
    by text, and only the other payloads are parsed as JSON.
    """
    v = F.col(value)
    staged = frames.withColumn("payload", ff.payload(v))
    # The array alone, without any text after its closing bracket.
    staged = staged.withColumn("_array", F.regexp_extract("payload", ff.FAST_TICKER_PATTERN, 0))
    staged = staged.withColumn("_fast", F.coalesce(F.col("_array") != "", F.lit(False)))
    fast = F.col("_fast")
    staged = staged.withColumns(
        {
            "channel": ff.channel(F.col("payload")),
            "_elements": F.when(~fast, ff.elements(F.col("payload"))),
        }
    )
    staged = staged.withColumn(
        "tick_texts",
        F.when(fast, F.regexp_extract_all(F.substr("_array", F.lit(len(ff.FAST_HEAD) + 1)), F.lit(ff.FAST_TICK_TEXT), 0)).otherwise(
            ff.tick_texts(F.col("_elements"))
        ),
    )
    # Only payloads off the fast path are parsed tick by tick and checked here;
    # the fast path's pattern already proves length, types and prices.
    staged = staged.withColumn("_parsed", F.when(~fast, F.transform("tick_texts", ff.split_tick)))

    def slow_check(check: Column) -> Column:
        return F.when(fast, F.lit(False)).otherwise(check)

    staged = staged.withColumns(
        {
            "_bad_length": slow_check(F.exists("_parsed", lambda p: F.coalesce(F.size(p) != 12, F.lit(True)))),
            "_bad_type": slow_check(F.exists("tick_texts", lambda t: ~ff.tick_has_types(t))),
            "_bad_price": slow_check(F.exists("_parsed", lambda p: ~ff.is_decimal_text(F.get(p, 1)))),
        }
    )
    el = F.col("_elements")
    time_col = event_time if event_time is not None else F.col("ts")
    status = (
        F.when(v.isNull(), "null_value")
        .when(ff.is_control(v), "control")
        .when(F.length(v) <= F.lit(limit), "short")
        .when(F.col("payload").isNull(), "no_array")
        .when(F.col("channel").isNull() & ~F.col("payload").rlike(ff.CHANNEL_PATTERN), "bad_channel")
        # A whole number beyond 32 bits is a channel too, though not the ticker channel.
        .when(F.coalesce(F.col("channel") != F.lit(ff.TICKER_CHANNEL), F.lit(True)), "other_channel")
        .when(F.length("payload") <= F.lit(limit), "short_payload")
        .when(~fast & el.isNull(), "bad_json")
        .when(~fast & ((F.size(el) < 2) | F.get(el, 1).isNotNull()), "second_not_null")
        .when(F.col("_bad_length"), "tick_length")
        .when(F.col("_bad_type"), "tick_type")
        .when(F.col("_bad_price"), "bad_price")
        .when(time_col.isNull(), "no_event_time")
        .otherwise("ok")
    )
    return (
        staged.withColumn("status", status)
        .withColumn("rejected", F.col("status").isin(*REJECTED))
        .drop("_array", "_elements", "_parsed", "_bad_length", "_bad_type", "_bad_price")
    )


def tick_parts(tick: Column, fast: Column) -> Column:
    """A tick's twelve elements as text: cut from the text on the fast path,
    parsed as JSON otherwise."""
    return F.when(fast, ff.split_fast_tick(tick)).otherwise(ff.split_tick(tick))


def accepted_ticks(classified: DataFrame, keep: list[str]) -> DataFrame:
    """One row per tick of each frame with status ``ok``: ``keep`` columns,
    ``tick_pos`` and the tick's elements as text in ``_parts``.

    The status test sits inside the generator rather than in a filter, so the
    optimizer cannot copy the whole validation into a pushed-down predicate
    and run it twice; each tick is split after the explode, per row.
    """
    ok_ticks = F.when(F.col("status") == "ok", F.col("tick_texts"))
    rows = classified.select(*keep, "_fast", F.posexplode(ok_ticks).alias("tick_pos", "_tick"))
    return rows.withColumn("_parts", tick_parts(F.col("_tick"), F.col("_fast"))).drop("_fast", "_tick")


def capture_columns(parts: str | Column = "_parts") -> dict[str, Column]:
    """Ticker (pair id as decimal text) and last price (double) of a decoded tick."""
    p = F.col(parts) if isinstance(parts, str) else parts
    return {
        # An id beyond 64 bits keeps its own text.
        "ticker": F.coalesce(F.get(p, 0).try_cast("bigint").cast("string"), F.get(p, 0)),
        "price": F.get(p, 1).try_cast("double"),
    }


def tick_table_columns(parts: str | Column = "_parts") -> dict[str, Column]:
    """The ten named tick fields; decimal texts kept exactly as sent."""
    p = F.col(parts) if isinstance(parts, str) else parts
    cols = {"pair_id": F.get(p, 0).try_cast("bigint")}
    for pos, name in ff.DECIMAL_POSITIONS[:6]:
        cols[name] = F.get(p, pos)
    cols["is_frozen"] = F.get(p, 7).try_cast("decimal(38,0)") > F.lit(0)
    for pos, name in ff.DECIMAL_POSITIONS[6:]:
        cols[name] = F.get(p, pos)
    return cols


def to_captures(ticks: DataFrame) -> DataFrame:
    """Project decoded ticks (``pair_id``, numeric ``last_price``, ``ts``) to
    captures: ticker text, event time and last price.  Ticks without a time or a
    finite price are dropped; frozen and repeated ticks stay."""
    return keep_where(ticks, F.col("ts").isNotNull() & F.col("last_price").isNotNull()).withColumns(
        {"ticker": F.col("pair_id").cast("string"), "price": F.col("last_price")}
    )


def stamp_frames(frames: DataFrame, received_at: str = "log_time") -> DataFrame:
    """Key each frame by its receive time as text, ``yyyy-MM-ddTHH:mm:ss.SSS UTC``
    (milliseconds cut), the form that :func:`with_key_time` reads back."""
    from tickstream.functions.times import format_key_time

    return frames.withColumn("key", format_key_time(F.col(received_at)))
