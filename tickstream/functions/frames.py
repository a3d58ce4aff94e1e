"""Column expressions that read exchange frames.

A ticker frame is a JSON array ``[1002, null, tick, tick, ...]``.  A tick is a
positional 12-element array::

    [pair_id, last, lowest_ask, highest_bid, pct_change, base_volume,
     quote_volume, frozen, high_24h, low_24h, int, int]

with the eight decimals quoted as text.  Parsing is done with ``from_json`` into
``array<string>``: nested arrays come back as compact JSON text, which a second
``from_json`` splits and a regular expression checks for the wire types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKER_CHANNEL = 1002
# Frames and payloads of this many characters or fewer carry no ticks.
SHORT_LIMIT = 50
# Heartbeat text and subscription acknowledgement sent on the feed.
HEARTBEAT_TEXT = "[1010]"
SUBSCRIBE_ACK = "[1002,1]"

# JSON as the standard has it; Spark would also take texts in single quotes.
STRICT_JSON = {"allowSingleQuotes": "false"}

# Names of the tick's positions 0..11 (10 and 11 are checked, never output).
TICK_FIELDS = [
    "pair_id", "last_price", "lowest_ask", "highest_bid", "pct_change", "base_volume",
    "quote_volume", "is_frozen", "high_24h", "low_24h",
]
# Positions of the eight decimal texts and their column names.
DECIMAL_POSITIONS = [
    (1, "last_price"), (2, "lowest_ask"), (3, "highest_bid"), (4, "pct_change"),
    (5, "base_volume"), (6, "quote_volume"), (8, "high_24h"), (9, "low_24h"),
]

_INT = r"-?(?:0|[1-9][0-9]*)"
# Possessive repeats take long texts and many ticks without recursion.
_STR = r'"(?:[^"\\]|\\.)*+"'
# Wire types of a tick in compact JSON: integers at 0, 7, 10 and 11, strings elsewhere.
TICK_TYPE_PATTERN = (
    r"^\[" + ",".join([_INT] + [_STR] * 6 + [_INT] + [_STR] * 2 + [_INT, _INT]) + r"\]$"
)
# Fast path: a compact ticker payload whose strings hold no quotes, escapes,
# brackets, commas or control characters and whose last prices are plain
# decimals.  A payload matching it is a valid JSON array of well-typed ticks, so
# its ticks can be cut out by text instead of parsed; any other payload takes
# the general JSON path.  The text after the closing bracket is ignored.
_SIMPLE = r'"[^"\\\[\],\x00-\x1f]*"'
_PLAIN_DECIMAL = r'"-?[0-9]{1,30}(?:\.[0-9]{1,30})?"'
_FAST_TICK = r"\[" + ",".join([_INT, _PLAIN_DECIMAL] + [_SIMPLE] * 5 + [_INT] + [_SIMPLE] * 2 + [_INT, _INT]) + r"\]"
FAST_TICKER_PATTERN = r"^\[1002,null(?:," + _FAST_TICK + r")*+\]"
# What stands before the first tick of a fast-path payload.
FAST_HEAD = "[1002,null"
# One tick of a fast-path payload: the innermost bracketed groups after the head.
FAST_TICK_TEXT = r"\[[^\[\]]*\]"
# A finite decimal number as text (surrounding white space allowed).
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
# The channel: an integer right after the payload's first bracket, then , or ].
CHANNEL_PATTERN = r"^\[(-?[0-9]+)[,\]]"


def is_control(value: Column) -> Column:
    """Heartbeat or subscription acknowledgement (null for a null value)."""
    return value.contains(HEARTBEAT_TEXT) | (value == F.lit(SUBSCRIBE_ACK))


def payload(value: Column) -> Column:
    """The value from its first ``[``, trailing characters up to U+0020 removed.

    Null when the value is null or holds no ``[``.
    """
    start = F.instr(value, "[")
    cut = F.substring(value, start, F.lit(2147483647))
    return F.when(start > 0, F.regexp_replace(cut, r"[\x00-\x20]+\z", ""))


def channel(payload_col: Column) -> Column:
    """The integer right after the payload's ``[``, read without parsing the rest."""
    text = F.regexp_extract(payload_col, CHANNEL_PATTERN, 1)
    return F.when(text != "", text.try_cast("int"))


def elements(payload_col: Column) -> Column:
    """Top-level elements of the payload as JSON text; null unless it starts with a whole array."""
    return F.from_json(payload_col, "array<string>", STRICT_JSON)


def tick_texts(elements_col: Column) -> Column:
    """The ticks: every element from the third on, in frame order."""
    return F.filter(elements_col, lambda x, i: i >= 2)


def split_tick(tick: Column) -> Column:
    """A tick's elements as text (strings unquoted); null unless it is a JSON array."""
    return F.from_json(tick, "array<string>", STRICT_JSON)


def split_fast_tick(tick: Column) -> Column:
    """The twelve element texts of a fast-path tick: its strings hold no
    brackets, quotes or commas, so removing those and splitting at commas is
    exact."""
    return F.split(F.regexp_replace(tick, r'[\["\]]', ""), ",")


def tick_has_length(tick: Column) -> Column:
    return F.coalesce(F.size(split_tick(tick)) == 12, F.lit(False))


def tick_has_types(tick: Column) -> Column:
    return tick.rlike(TICK_TYPE_PATTERN)


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a finite decimal number (``NaN``, ``abc`` and empty are not).

    The pattern admits only digits, a point and an exponent, so the cast can
    fail only by overflowing to infinity."""
    return F.coalesce(
        text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(float("inf"))),
        F.lit(False),
    )


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal number, else null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))




def tick_decodes(tick: Column) -> Column:
    """Twelve elements of the wire types."""
    return tick_has_length(tick) & tick_has_types(tick)
