"""Tables that a stream keeps up to date: the latest quotes, trading periods, and a log without re-sent records.

Their rows change as records arrive, so each batch writes a new version from the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.times import add_ms, floor_time, parse_duration_ms, with_key_time
from tickstream.operators.ordering import running_max
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources.logs import read_log_stream
from tickstream.sources.wire import decode_capture_log
from tickstream.streaming.batch_tables import BatchTable, Progress, run_batches
from tickstream.streaming.replay import land_slice, stage_slices
from tickstream.streaming.stages import CAPTURE, REJECTED, decoded_quarantine

QUOTE = (
    "last_price string, lowest_ask string, highest_bid string, pct_change string, base_volume string, "
    "quote_volume string, is_frozen boolean, high_24h string, low_24h string"
)
TICK = f"partition int, offset bigint, ts timestamp, tick_pos int, pair_id bigint, {QUOTE}"
BOARD = f"pair_id bigint, ts timestamp, {QUOTE}, partition int, offset bigint, tick_pos int"
PERIODS = "ticker string, first_ts timestamp, last_ts timestamp, n_captures bigint"
LOG = "partition int, offset bigint, key string, value string, log_time timestamp"
#: What is remembered of a record: the digest of its content, its first offset and its event time.
SEEN = "partition int, content binary, first bigint, ts timestamp"


@dataclass(frozen=True)
class LiveTable:
    """A stage under the folder ``out`` whose ``table`` has a version for each batch; the last one is current."""

    out: str

    @property
    def progress(self) -> Progress:
        return Progress(f"{self.out}/progress")

    @property
    def rejected(self) -> BatchTable:
        return BatchTable(f"{self.out}/quarantine", REJECTED)

    def current(self, spark: SparkSession, table: BatchTable) -> DataFrame:
        last = self.progress.whole(spark).agg(F.max("batch_id")).first()[0]
        return table.before(spark, 0 if last is None else last + 1)


class MarketBoard(LiveTable):
    """The latest tick of every currency pair.

    The tick with the greatest time counts, of equal times the one that stands last in the log; so neither the
    order in which ticks arrive nor copies of records change the board.
    """

    @property
    def board(self) -> BatchTable:
        return BatchTable(f"{self.out}/board", BOARD)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        rows = fl.split_rows(fl.decode_feed(self.progress.unread(batch, batch_id)), tick_table=True)
        rows = BatchTable(f"{self.out}/ticks", f"{TICK}, key string, value string, status string, kind string").write(rows, batch_id)
        self.rejected.write(decoded_quarantine(rows), batch_id)
        names = self.board.schema.replace(",", "").split()[::2]
        ticks = rows.where("kind = 'tick'").select(*names).unionByName(self.board.before(batch.sparkSession, batch_id))
        latest = F.max_by(F.struct(*names), F.struct("ts", "partition", "offset", "tick_pos")).alias("tick")
        self.board.write(ticks.groupBy("pair_id").agg(latest).select("tick.*"), batch_id)
        self.progress.write(self.progress.after(batch, batch_id), batch_id)


def join_periods(periods: DataFrame, gap: str) -> DataFrame:
    """Join periods of a ticker that are at most ``gap`` apart or overlap."""
    in_order = Window.partitionBy("ticker").orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_ts") > add_ms(F.col("reached"), parse_duration_ms(gap)), F.lit(True))
    marked = periods.withColumn("reached", reached).withColumn("number", F.sum(begins.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = marked.groupBy("ticker", "number").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_captures").alias("n_captures")
    )
    return joined.drop("number")


def trading_periods(captures: DataFrame, gap: str) -> DataFrame:
    """The periods in which each capture of a ticker comes at most ``gap`` after the one before.

    Captures are first summed up in stretches no longer than the gap, so only these are put in order.
    """
    stretch = floor_time(F.col("ts"), min(parse_duration_ms(gap), 60_000))
    short = captures.groupBy("ticker", stretch.alias("stretch")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_captures")
    )
    return join_periods(short.drop("stretch"), gap)


@dataclass(frozen=True)
class TradingPeriods(LiveTable):
    """When each ticker traded.  A late capture extends a period, or joins two into one that replaces both."""

    gap: str = "10 minutes"

    @property
    def periods(self) -> BatchTable:
        return BatchTable(f"{self.out}/periods", PERIODS)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        bad = F.col("reason").isNotNull()
        decoded = decode_capture_log(self.progress.unread(batch, batch_id)).withColumns({c: F.when(bad, F.col(c)) for c in ("key", "value")})
        records = BatchTable(f"{self.out}/records", f"{CAPTURE}, reason string, key string, value string")
        records = records.write(decoded.dropDuplicates(["partition", "offset"]), batch_id)
        self.rejected.write(records.where(bad), batch_id)
        periods = trading_periods(records.where(~bad), self.gap).unionByName(self.periods.before(batch.sparkSession, batch_id))
        self.periods.write(join_periods(periods, self.gap), batch_id)
        self.progress.write(self.progress.after(batch, batch_id), batch_id)

    def with_quiet(self, spark: SparkSession) -> DataFrame:
        """The current periods, each with the start of the ticker's next one."""
        following = F.lead("first_ts").over(Window.partitionBy("ticker").orderBy("first_ts"))
        return self.current(spark, self.periods).withColumn("quiet_until", following)


@dataclass(frozen=True)
class ResentFilter(LiveTable):
    """A frame log without the records that were sent again under a new offset.

    A record is re-sent if one with a smaller offset in its partition has the same key and value, and its event
    time is less than ``keep`` behind the partition's greatest one.  Contents are remembered by digest
    for as long as that can hold, so the state is bounded by the records of that time.
    """

    keep: str = "12 hours"

    @property
    def cleaned(self) -> BatchTable:
        return BatchTable(f"{self.out}/cleaned", LOG)

    @property
    def resent(self) -> BatchTable:
        return BatchTable(f"{self.out}/resent", LOG)

    @property
    def seen(self) -> BatchTable:
        return BatchTable(f"{self.out}/seen", SEEN)

    def _remembered(self, now: Column) -> Column:
        return add_ms(F.col("ts"), parse_duration_ms(self.keep)) > now

    def take(self, batch: DataFrame, batch_id: int) -> None:
        spark, record = batch.sparkSession, ["partition", "offset"]
        new = self.progress.unread(batch, batch_id)
        content = F.concat(*[F.unhex(F.sha2(F.col(c).cast("binary"), 256)) for c in ("key", "value")])
        own = BatchTable(f"{self.out}/contents", "partition int, offset bigint, content binary, ts timestamp")
        digests = with_key_time(new.withColumn("content", content)).select(*record, "content", "ts")
        own = own.write(digests.dropDuplicates(record), batch_id)
        before = self.progress.before(spark, batch_id).select("partition", "time")
        # Only records with a time and a content can be re-sent ones.
        named = own.where("content is not null and ts is not null").select("partition", "content", F.col("offset").alias("first"), "ts")
        first = named.unionByName(self.seen.before(spark, batch_id)).groupBy("partition", "content")
        first = first.agg(F.min("first").alias("first"), F.first("ts").alias("ts"), F.count("*").alias("n"))
        copies = own.join(first.where("n > 1").drop("ts"), ["partition", "content"]).where("offset > first").select(*record, "ts")
        timed = running_max(own.select(*record, "ts"), "ts", "shown").select(*record, "shown").join(before, "partition", "left")
        repeats = copies.join(timed, record).where(self._remembered(F.greatest("shown", "time")))
        # Texts are joined to the written table, which is mostly small, so few of them are shuffled for it.
        repeats = BatchTable(f"{self.out}/repeats", "partition int, offset bigint").write(repeats, batch_id)
        self.cleaned.write(new.join(repeats, record, "left_anti").dropDuplicates(record), batch_id)
        self.resent.write(new.join(repeats, record, "left_semi").dropDuplicates(record), batch_id)
        progress = self.progress.after(batch, batch_id, own.select("partition", F.col("ts").alias("time")))
        current = first.join(progress.select("partition", "time"), "partition").where(self._remembered(F.col("time")))
        self.seen.write(current, batch_id)
        self.progress.write(progress, batch_id)


def _replay(spark: SparkSession, data_dir: str, table: str, run: str, take: Callable[[DataFrame, int], None], stops: int) -> None:
    """Give a stage the whole log as a stream that stops and goes on."""
    log = inputs.log(spark, data_dir, table)
    for number in range(stage_slices(log, f"{run}/slices", at_least=stops + 1)):
        land_slice(log, f"{run}/slices", number, f"{run}/landing")
        run_batches(read_log_stream(spark, f"{run}/landing"), take, f"{run}/checkpoint").awaitTermination()


def market_board_stream_job(spark: SparkSession, data_dir: str, stops: int = 2) -> DataFrame:
    """The latest quote of every currency pair after the whole frame log."""
    run = run_folder(spark, "market_board_stream")
    board = MarketBoard(f"{run}/board")
    _replay(spark, data_dir, "feed_frames", run, board.take, stops)
    return board.current(spark, board.board)


def quiet_periods_stream_job(spark: SparkSession, data_dir: str, stops: int = 2) -> DataFrame:
    """When each ticker of the capture log traded, and when it was quiet."""
    run = run_folder(spark, "quiet_periods_stream")
    periods = TradingPeriods(f"{run}/periods")
    _replay(spark, data_dir, "capture_log", run, periods.take, stops)
    return periods.with_quiet(spark)


def drop_resent_frames_stream_job(spark: SparkSession, data_dir: str, stops: int = 2) -> DataFrame:
    """The frame log without re-sent frames, which go to a table beside it."""
    run = run_folder(spark, "drop_resent_frames_stream")
    frames = ResentFilter(f"{run}/frames")
    _replay(spark, data_dir, "feed_frames", run, frames.take, stops)
    return frames.cleaned.whole(spark).drop("batch_id")
