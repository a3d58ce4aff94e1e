"""Streaming stages: decoding, event times, windows and snapshots, each with state in tables of its own."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions.times import add_ms, label_time, parse_duration_ms, window_label, with_key_time
from tickstream.operators.ordering import keep_where, running_max
from tickstream.operators.snapshots import build_snapshots, merge_windows
from tickstream.operators.windows import collect_windows
from tickstream.plans import flatten as fl
from tickstream.sources.wire import decode_capture_log, decode_window_log
from tickstream.streaming.batch_tables import BatchTable, Progress, follow, run_batches
from tickstream.streaming.event_groups import EventGroups

CAPTURE = "partition int, offset bigint, ticker string, ts timestamp, price double"
FRAME_CAPTURE = "partition int, offset bigint, tick_pos int, ticker string, ts timestamp, price double"
CAPTURES = "array<struct<ts:timestamp,price:double>>"
WINDOW_RECORD = f"partition int, offset bigint, label string, snap_time timestamp, ticker string, captures {CAPTURES}"
WINDOWS = f"label string, window_start timestamp, window_end timestamp, ticker string, captures {CAPTURES}, last_ts timestamp"
SNAPSHOTS = f"label string, snap_time timestamp, snap_window_start timestamp, captures map<string,{CAPTURES}>"
REJECTED = "partition int, offset bigint, reason string, key string, value string"
FILLED = "partition int, offset bigint, ts timestamp, filled boolean"
DECODED = (
    "partition int, offset bigint, ts timestamp, key string, value string, rejected boolean, tick_pos int, "
    "ticker string, price double, status string, kind string"
)


@dataclass(frozen=True)
class FrameDecoder:
    """Decodes each frame of a stream once, into captures and rejected frames.

    Each log partition arrives in offset order, so a record at or below the highest offset of the batches
    before is a copy and is dropped; copies within a batch are removed there.
    """

    out: str

    @property
    def progress(self) -> Progress:
        return Progress(f"{self.out}/progress")

    @property
    def decoded(self) -> BatchTable:
        return BatchTable(f"{self.out}/decoded", DECODED)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        self.decoded.write(fl.split_rows(fl.decode_feed(self.progress.unread(batch, batch_id))), batch_id)
        self.progress.write(self.progress.after(batch, batch_id), batch_id)

    def start(self, frames: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_batches(frames, self.take, checkpoint, available_now)

    def captures(self, spark: SparkSession) -> DataFrame:
        return decoded_captures(self.decoded.whole(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return decoded_quarantine(self.decoded.whole(spark))


def decoded_captures(decoded: DataFrame) -> DataFrame:
    """The captures in what a :class:`FrameDecoder` writes."""
    return decoded.where("kind = 'capture'").select(*fl.CAPTURE_COLUMNS)


def decoded_quarantine(decoded: DataFrame) -> DataFrame:
    """The rejected frames in what a :class:`FrameDecoder` writes, with their reason."""
    return decoded.where("kind = 'quarantine'").select(
        "partition", "offset", F.col("status").alias("reason"), "key", "value"
    )


def take_log(groups: EventGroups, decode: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A step that decodes the unread records of a log and adds them to ``groups``; rejected ones go to a table beside it."""
    rejected = rejected_records(groups)

    def take(batch: DataFrame, batch_id: int) -> None:
        new = groups.progress.unread(batch, batch_id)
        bad = F.col("reason").isNotNull()
        decoded = decode(new).withColumns({c: F.when(bad, F.col(c).cast("string")) for c in ("key", "value")})
        schema = f"{groups.rows}, reason string, key string, value string"
        records = BatchTable(f"{groups.out}/records", schema).write(decoded.dropDuplicates(["partition", "offset"]), batch_id)
        rejected.write(records.where(bad), batch_id)
        groups.take(new, records.where(~bad).drop("reason", "key", "value"), batch_id)

    return take


def rejected_records(groups: EventGroups) -> BatchTable:
    return BatchTable(f"{groups.out}/quarantine", REJECTED)


def _windows(rows: DataFrame, width: str, order: Sequence[str]) -> DataFrame:
    ends = rows.withColumn("window_start", F.col("group_start")).withColumn("window_end", add_ms(F.col("group_start"), parse_duration_ms(width)))
    # Dealt once by window, for the lists' chunks as well as for the lists.
    ends = ends.repartition("ticker", "window_start")
    return collect_windows(ends, order=order, n_col=None).withColumn("label", window_label(F.col("window_end")))


def log_windows(out: str, width: str = "1 minute", grace: str = "1 minute", idle: str | None = None) -> EventGroups:
    """Each ticker's windows of a capture log."""
    return EventGroups(out, CAPTURE, "ts", partial(_windows, width=width, order=("offset",)), WINDOWS, width, grace, idle)


def frame_windows(out: str, width: str, grace: str) -> EventGroups:
    """Each ticker's windows of the captures of a frame log."""
    return EventGroups(out, FRAME_CAPTURE, "ts", partial(_windows, width=width, order=("offset", "tick_pos")), WINDOWS, width, grace)


def _snapshots(rows: DataFrame) -> DataFrame:
    key = ("label", "snap_time", "snap_window_start")
    return build_snapshots(merge_windows(rows.withColumnRenamed("group_start", "snap_window_start"), (*key, "ticker")), key)


def log_snapshots(out: str, width: str = "1 minute", grace: str = "1 minute", idle: str | None = None) -> EventGroups:
    """Market snapshots of a log of windows."""
    return EventGroups(out, WINDOW_RECORD, "snap_time", _snapshots, SNAPSHOTS, width, grace, idle)


def _window_snapshots(rows: DataFrame) -> DataFrame:
    windows = _windows(rows, "1 minute", ("offset", "tick_pos")).withColumn("snap_time", F.col("window_end"))
    return build_snapshots(windows.withColumn("snap_window_start", F.col("window_end")), ("label", "snap_time", "snap_window_start"))


def chained_snapshots(out: str) -> EventGroups:
    """Minute snapshots of the captures of a frame log, each written as soon as its data window closes."""
    return EventGroups(out, FRAME_CAPTURE, "ts", _window_snapshots, SNAPSHOTS)


def follow_decoder(
    spark: SparkSession, decoder: FrameDecoder, groups: EventGroups, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Group the captures that ``decoder`` has written."""

    def take(decoded: DataFrame, batch_id: int) -> None:
        captures = groups.progress.unread(decoded_captures(decoded), batch_id)
        groups.take(captures, captures, batch_id)

    return follow(spark, decoder.progress, decoder.decoded, take, checkpoint, available_now)


def follow_windows(
    spark: SparkSession, windows: EventGroups, snapshots: EventGroups, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Take snapshots of the windows that another stage has closed.  All windows with a label close together, in order of labels."""

    def take(closed: DataFrame, batch_id: int) -> None:
        time = label_time(F.col("label"))
        records = closed.select(F.lit(0).alias("partition"), F.unix_seconds(time).alias("offset"), "label", time.alias("snap_time"), "ticker", "captures")
        records = snapshots.progress.unread(records, batch_id)
        snapshots.take(records, records, batch_id)

    return follow(spark, windows.progress, windows.closed, take, checkpoint, available_now)


@dataclass(frozen=True)
class TimeFiller:
    """Gives each frame of a stream its event time, or else the greatest one of its log partition so far."""

    out: str

    @property
    def progress(self) -> Progress:
        return Progress(f"{self.out}/progress")

    @property
    def filled(self) -> BatchTable:
        return BatchTable(f"{self.out}/filled", FILLED)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        new = self.progress.unread(batch, batch_id)
        own = with_key_time(new.select("partition", "offset", "key"), out="own", precision="second")
        own = BatchTable(f"{self.out}/own_times", "partition int, offset bigint, own timestamp").write(own.dropDuplicates(["partition", "offset"]), batch_id)
        before = self.progress.before(batch.sparkSession, batch_id).select("partition", "time")
        earlier = running_max(own, "own", "earlier", inclusive=False).join(F.broadcast(before), "partition", "left")
        timed = earlier.withColumn("ts", F.coalesce("own", F.greatest("earlier", "time"))).where("ts is not null")
        self.filled.write(timed.withColumn("filled", F.col("own").isNull()), batch_id)
        self.progress.write(self.progress.after(batch, batch_id, own.withColumnRenamed("own", "time")), batch_id)

    def start(self, frames: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_batches(frames, self.take, checkpoint, available_now)


def take_captures(groups: EventGroups) -> Callable[[DataFrame, int], None]:
    """A step that adds the unread records of a capture log."""
    return take_log(groups, decode_capture_log)


def take_windows(groups: EventGroups) -> Callable[[DataFrame, int], None]:
    """A step that adds the unread records of a window log."""
    return take_log(groups, decode_window_log)
