"""Flatten: raw frames to captures (and the full tick table), with quarantine.

Accepted frames give one capture per tick; skipped frames (heartbeats, acks,
short frames, other channels) give nothing; rejected frames give nothing and are
reported with a reason.  A frame with one bad tick is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import frames as ff
from tickstream.operators import frames as fo
from tickstream.operators.event_time import fill_event_time
from tickstream.operators.ordering import by_log_bucket
from tickstream.functions.times import with_key_time

CAPTURE_COLUMNS = ["partition", "offset", "tick_pos", "ticker", "ts", "price"]


def decode_feed(frames: DataFrame, precision: str = "fraction", fill: bool = False) -> DataFrame:
    """Validate frames and give each its event time ``ts``.

    With ``fill`` a key without its own time takes the greatest own time of an
    earlier record of the same log partition; records with no such time are
    dropped as skipped, not rejected.  Only the narrow ``(partition, offset,
    own time)`` rows are shuffled to compute the fallback, and only the few
    frames without an own time are joined with it; the others keep their own
    time and are never shuffled.
    """
    if not fill:
        return fo.classify_frames(with_key_time(frames, precision=precision))
    own = with_key_time(frames, out="own_ts", precision=precision)
    times = by_log_bucket(own.select("partition", "offset", "own_ts"))
    # Copies of a record may repeat here and in the join below; the outputs'
    # own de-duplication removes them, so no extra exchange is spent on it.
    fallback = fill_event_time(times, own="own_ts", out="ts").filter(F.col("filled"))
    fallback = fallback.select("partition", "offset", "ts")
    timed = own.filter(F.col("own_ts").isNotNull()).withColumn("ts", F.col("own_ts"))
    untimed = own.filter(F.col("own_ts").isNull()).drop("own_ts").join(fallback, ["partition", "offset"])
    staged = timed.drop("own_ts").unionByName(untimed)
    return fo.classify_frames(staged)


def captures_of(decoded: DataFrame, dedup: bool = True) -> DataFrame:
    """Capture rows of accepted frames, one per tick (copies of a record once;
    pass ``dedup=False`` when the input already holds one row per record)."""
    ticks = fo.accepted_ticks(decoded, ["partition", "offset", "ts"])
    caps = ticks.withColumns(fo.capture_columns()).select(*CAPTURE_COLUMNS)
    return caps.distinct() if dedup else caps


def tick_rows_of(decoded: DataFrame) -> DataFrame:
    """The full tick table of accepted frames: ten named fields, texts as sent."""
    ticks = fo.accepted_ticks(decoded, ["partition", "offset", "ts"])
    cols = fo.tick_table_columns()
    return ticks.withColumns(cols).select("partition", "offset", "tick_pos", "ts", *cols.keys()).distinct()


def rejected_of(decoded: DataFrame, dedup: bool = True) -> DataFrame:
    """Rejected records for quarantine: ``partition, offset, reason, key, value``."""
    bad = F.when(F.col("rejected"), F.array(F.struct(F.col("status").alias("reason"))))
    rows = decoded.select("partition", "offset", "key", "value", F.explode(bad).alias("_q"))
    out = rows.select("partition", "offset", F.col("_q.reason").alias("reason"), "key", "value")
    return out.distinct() if dedup else out




def split_rows(
    decoded: DataFrame,
    tick_table: bool = False,
    keys: tuple[str, ...] = ("partition", "offset", "ts"),
    texts: tuple[str, ...] = ("key", "value"),
) -> DataFrame:
    """Every output of a decode in one pass: one row per capture (``kind`` =
    ``capture``, or ``tick`` with the full tick fields) and one per rejected
    record (``quarantine``, with its raw text).

    Written partitioned by ``kind``, this produces all outputs from a single
    scan and decode; copies of a record are removed once, by ``distinct``.  A
    rejected frame contributes one empty tick slot, which becomes its
    quarantine row, so a single explode yields every row.
    """
    fields = fo.tick_table_columns if tick_table else fo.capture_columns
    kind = "tick" if tick_table else "capture"
    ok = F.col("status") == "ok"
    slots = (
        F.when(ok, F.col("tick_texts"))
        .when(F.col("rejected"), F.array(F.lit(None).cast("string")))
        .otherwise(F.array().cast("array<string>"))
    )
    keep_text = F.col("rejected")
    rows = decoded.select(
        *keys, *[F.when(keep_text, F.col(c)).alias(c) for c in texts],
        "status", "rejected", "_fast", F.posexplode(slots).alias("_pos", "_tick"),
    )
    is_tick = F.col("status") == "ok"
    rows = rows.withColumn("_parts", F.when(is_tick, fo.tick_parts(F.col("_tick"), F.col("_fast"))))
    cols = fields("_parts")
    out = rows.select(
        *keys, *texts, "rejected",
        F.when(is_tick, F.lit(kind)).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(is_tick, F.col("_pos").cast("int")).alias("tick_pos"),
        *[c.alias(k) for k, c in cols.items()],
        F.when(~is_tick, F.col("status")).alias("status"),
    )
    return out.distinct()


def status_rows(decoded: DataFrame) -> DataFrame:
    """One row per record with its status; rejected records keep their raw key
    and value, so that writing these rows partitioned by ``rejected`` yields the
    status table and the quarantine in one pass."""
    bad = F.col("rejected")
    return decoded.select(
        "partition", "offset", "status", "rejected",
        F.when(bad, F.col("key")).alias("key"), F.when(bad, F.col("value")).alias("value"),
    ).distinct()


def _field_types(tick_table: bool) -> dict[str, str]:
    if tick_table:
        types = {"pair_id": "bigint"}
        for _, name in ff.DECIMAL_POSITIONS[:6]:
            types[name] = "string"
        types["is_frozen"] = "boolean"
        for _, name in ff.DECIMAL_POSITIONS[6:]:
            types[name] = "string"
        return types
    return {"ticker": "string", "price": "double"}


def fail_on_rejected(decoded: DataFrame) -> DataFrame:
    """Stop the job at the first rejected record, naming its partition and offset."""
    message = F.concat(
        F.lit("rejected frame: partition "), F.col("partition").cast("string"),
        F.lit(", offset "), F.col("offset").cast("string"), F.lit(", reason "), F.col("status"),
    )
    # A projection, not a filter: the check cannot be pushed below the decode.
    return decoded.withColumn(
        "status", F.when(F.col("rejected"), F.raise_error(message)).otherwise(F.col("status"))
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Validate recorded lines (``file_name, line_no, value``) by the frame rules
    without an event time."""
    return fo.classify_frames(lines, event_time=F.lit(True))


def recording_rows(decoded_lines: DataFrame) -> DataFrame:
    """Captures and rejected lines of recorded files, split by ``kind``."""
    return split_rows(decoded_lines, keys=("file_name", "line_no"), texts=("value",))


def validate_frames(frames: DataFrame, on_error: str = "quarantine", precision: str = "fraction") -> DataFrame:
    """Validate frames (see :func:`decode_feed`).  ``on_error="quarantine"``
    keeps rejected frames with their status for a quarantine table;
    ``on_error="fail"`` stops the job at the first rejected frame."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    decoded = decode_feed(frames, precision)
    return fail_on_rejected(decoded) if on_error == "fail" else decoded
