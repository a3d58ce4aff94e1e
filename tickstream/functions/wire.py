"""Column expressions for the JSON wire forms of captures, windows and snapshots.

Wire captures are ``{"timeStamp": epoch ms, "value": price}``.  Numbers may be
JSON numbers or numeric text; ``timeStamp`` must be a whole number and ``value``
finite.  A missing or null field is an error, never a zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.functions.frames import DECIMAL_PATTERN, STRICT_JSON

_MAX_MS = (2**63 - 1) // 1000  # what a timestamp holds, in microseconds


def number(text: Column) -> Column:
    """Decimal text as double; null for other forms that a cast would take, such as ``1.5d``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whole_ms(text: Column) -> Column:
    """A whole number of epoch ms (``123``, ``123.0``, ``"123"``) as bigint, else null."""
    d = number(text)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float(_MAX_MS))) & (d == F.floor(d))
    return F.when(ok, d.cast("bigint"))


def finite_number(text: Column) -> Column:
    """A finite number (JSON number or numeric text) as double, else null."""
    d = number(text)
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def wire_capture(item: Column) -> Column:
    """``struct<timeStamp:string, value:string>`` to ``struct<ts, price>``; null when invalid."""
    ms = whole_ms(item["timeStamp"])
    price = finite_number(item["value"])
    return F.when(
        item.isNotNull() & ms.isNotNull() & price.isNotNull(),
        F.struct(F.timestamp_millis(ms).alias("ts"), price.alias("price")),
    )


def convert_captures(items: Column) -> Column:
    """A wire list to a capture list, element by element: an invalid element
    becomes null.  Each text is cast once."""
    nums = F.transform(
        items,
        lambda c: F.struct(
            number(c["timeStamp"]).alias("t"), number(c["value"]).alias("v")
        ),
    )

    def capture(n: Column) -> Column:
        t, v = n["t"], n["v"]
        ok_t = ~F.isnan(t) & (F.abs(t) < F.lit(float(_MAX_MS))) & (t == F.floor(t))
        ok_v = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        return F.when(
            ok_t & ok_v, F.struct(F.timestamp_millis(t.cast("bigint")).alias("ts"), v.alias("price"))
        )

    return F.transform(nums, capture)


def all_present(converted: Column) -> Column:
    """True when a converted list exists and none of its elements is null."""
    return converted.isNotNull() & F.forall(converted, lambda c: c.isNotNull())


def wire_captures(items: Column) -> Column:
    """A wire list to a capture list; null when the list or any element is invalid."""
    converted = convert_captures(items)
    return F.when(all_present(converted), converted)


def parse_capture(value: Column) -> Column:
    return F.from_json(value, schemas.WIRE_CAPTURE, STRICT_JSON)


def parse_window(value: Column) -> Column:
    return F.from_json(value, schemas.WIRE_WINDOW, STRICT_JSON)


def parse_snapshot(value: Column) -> Column:
    return F.from_json(value, schemas.WIRE_SNAPSHOT, STRICT_JSON)


def parse_snapshot_counts(value: Column) -> Column:
    """The map of a snapshot with its captures left as text."""
    return F.from_json(value, schemas.WIRE_SNAPSHOT_COUNTS, STRICT_JSON)["capture"]


def convert_snapshot_map(parsed: Column) -> Column:
    """The ticker-to-captures map of a parsed snapshot, lists converted element
    by element (see :func:`convert_captures`)."""
    return F.transform_values(parsed["capture"], lambda k, v: convert_captures(v))


def map_all_present(converted: Column) -> Column:
    return converted.isNotNull() & F.forall(F.map_values(converted), all_present)


def snapshot_map(parsed: Column) -> Column:
    """The ticker-to-captures map of a parsed snapshot; null when any list is invalid."""
    converted = convert_snapshot_map(parsed)
    return F.when(map_all_present(converted), converted)


def capture_to_wire(c: Column) -> Column:
    """A capture as a wire struct: whole epoch ms (sub-ms cut) and price."""
    return F.struct(F.unix_millis(c["ts"]).alias("timeStamp"), c["price"].alias("value"))


def captures_to_wire(captures: Column) -> Column:
    return F.transform(captures, capture_to_wire)


def split_snapshot_key(key: Column) -> tuple[Column, Column]:
    """Label text and snapshot-window start (ms) of a binary snapshot key:
    UTF-8 label bytes followed by 8 big-endian bytes of signed epoch ms.
    Both are null when the key is 8 bytes or shorter."""
    n = F.length(key)
    long_enough = n > F.lit(8)
    label = F.when(long_enough, F.try_validate_utf8(F.substring(key, F.lit(1), n - F.lit(8)).cast("string")))
    tail = F.substring(key, n - F.lit(7), F.lit(8))
    ms = F.conv(F.hex(tail), 16, -10).try_cast("bigint")
    # Eight bytes that are not a plausible epoch-ms value (e.g. a key without
    # them, whose tail is label text) give null rather than an overflow.
    start_ms = F.when(long_enough & ms.between(-_MAX_MS, _MAX_MS), ms)
    return label, start_ms


def snapshot_key(label: Column, start: Column) -> Column:
    """Binary snapshot key: UTF-8 label, then the window start as 8 big-endian bytes of epoch ms."""
    ms = F.unix_millis(start)
    return F.concat(F.encode(label, "UTF-8"), F.unhex(F.lpad(F.hex(ms), 16, "0")))
