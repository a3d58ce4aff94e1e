"""Alerts when a price has moved by about one percent within ten minutes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import add_ms, parse_duration_ms
from tickstream.operators.ordering import running_max
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources.logs import read_log_stream
from tickstream.streaming.batch_tables import BatchTable, run_batches
from tickstream.streaming.live_tables import LiveTable
from tickstream.streaming.replay import land_slice, stage_slices
from tickstream.streaming.stages import DECODED, FRAME_CAPTURE, decoded_captures, decoded_quarantine

ALERT = "partition int, offset bigint, tick_pos int, direction string, ticker string, ts timestamp, price double"


def lowest_before(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each place i, the least of ``values[first[i] : i + 1]``, from the least of every run of 1, 2, 4... values."""
    size = np.arange(len(values)) - first + 1
    level = np.frexp(size)[1] - 1
    found, runs = np.empty(len(values)), values
    for power in range(int(level.max()) + 1):
        own = np.flatnonzero(level == power)
        found[own] = np.minimum(runs[first[own]], runs[own - (1 << power) + 1])
        runs = np.minimum(runs[: -(1 << power)], runs[1 << power :]) if len(runs) > 1 << power else runs
    return found


@dataclass(frozen=True)
class PriceAlerts(LiveTable):
    """Raises ``up`` or ``down`` for a capture whose price is by ``change`` (of its logarithm) above the least, or below the greatest, of the ``span`` before it.

    All captures of the ticker in that time count, in whatever order they came.  So a capture is judged once every log
    partition has passed its time by ``span``, and one that comes later than that is late and counts nowhere.
    An alert is never taken back, and how the stream is cut into batches changes nothing.
    """

    span: str = "10 minutes"
    change: float = 0.01

    @property
    def alerts(self) -> BatchTable:
        return BatchTable(f"{self.out}/alerts", ALERT)

    @property
    def held(self) -> BatchTable:
        """Captures that are not judged yet, and those that they are compared with."""
        return BatchTable(f"{self.out}/held", FRAME_CAPTURE)

    def _passed(self, progress: DataFrame) -> F.Column:
        """The time up to which captures can be judged: the slowest partition's, less the span.  Very early while one has shown none."""
        slowest = progress.agg(F.when(F.count("*") == F.count("time"), F.min("time"))).first()[0]
        return add_ms(F.coalesce(F.lit(slowest).cast("timestamp"), F.timestamp_seconds(F.lit(0))), -parse_duration_ms(self.span))

    def _judge(self, held: DataFrame, after: F.Column, until: F.Column | None) -> DataFrame:
        """Alerts of the captures with times later than ``after``, up to ``until``."""
        span_us, change = parse_duration_ms(self.span) * 1000, self.change
        due = (F.col("ts") > after) & (F.lit(True) if until is None else F.col("ts") <= until)
        stretch = F.floor(F.unix_micros("ts") / span_us)
        # A stretch as long as the span is also compared with the one before it, so it takes those captures along.
        rows = held.select("*", due.alias("due"), F.posexplode(F.array(stretch, stretch + 1)).alias("copy", "stretch"))
        rows = rows.withColumn("due", F.col("due") & (F.col("copy") == 0)).drop("copy")

        def compare(table: pa.Table) -> pa.Table:
            table = table.sort_by("ts")
            times = table["ts"].cast(pa.int64()).to_numpy()
            logs = np.log(table["price"].to_numpy())
            # Captures with the same time all count: look from the last of them.
            last = np.searchsorted(times, times, "right") - 1
            first = np.searchsorted(times, times - span_us, "right")
            low, high = lowest_before(logs, first)[last], -lowest_before(-logs, first)[last]
            due = table["due"].to_numpy()
            found = []
            for direction, raised in (("up", logs - low >= change), ("down", high - logs >= change)):
                own = table.filter(pa.array(raised & due))
                found.append(own.append_column("direction", pa.array([direction] * len(own), pa.string())).select(names))
            return pa.concat_tables(found)

        names = ["partition", "offset", "tick_pos", "direction", "ticker", "ts", "price"]
        return rows.groupBy("ticker", "stretch").applyInArrow(compare, ALERT)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = BatchTable(f"{self.out}/decoded", DECODED).write(fl.split_rows(fl.decode_feed(self.progress.unread(batch, batch_id))), batch_id)
        self.rejected.write(decoded_quarantine(decoded), batch_id)
        captures = decoded_captures(decoded).where("price > 0")
        before = self.progress.before(spark, batch_id)
        timed = running_max(captures, "ts", "shown").join(before.select("partition", "time"), "partition", "left")
        kept = timed.where(add_ms(F.col("ts"), parse_duration_ms(self.span)) > F.greatest("shown", "time"))
        progress = self.progress.after(batch, batch_id, captures.select("partition", F.col("ts").alias("time")))
        self._advance(kept.drop("_bucket", "shown", "time").unionByName(self.held.before(spark, batch_id)), self._passed(before), self._passed(progress), batch_id)
        self.progress.write(progress, batch_id)

    def _advance(self, held: DataFrame, after: F.Column, until: F.Column | None, batch_id: int) -> None:
        self.alerts.write(self._judge(held, after, until), batch_id)
        needed = F.lit(False) if until is None else F.col("ts") > add_ms(until, -parse_duration_ms(self.span))
        self.held.write(held.where(needed), batch_id)

    def end(self, spark: SparkSession) -> None:
        """The log has ended: judge the captures that are still held."""
        last = self.progress.whole(spark).agg(F.max("batch_id")).first()[0]
        if last is not None and last >= 0:
            progress = self.progress.read(spark, last)
            self._advance(self.held.read(spark, last), self._passed(progress), None, last + 1)
            self.progress.write(progress, last + 1)


def price_alerts_stream_job(spark: SparkSession, data_dir: str, stops: int = 1) -> DataFrame:
    """All alerts of the frame log."""
    run = run_folder(spark, "price_alerts_stream")
    alerts = PriceAlerts(f"{run}/alerts")
    log = inputs.log(spark, data_dir, "feed_frames")
    alerts.progress.expect(log)
    for number in range(stage_slices(log, f"{run}/slices", at_least=stops + 1)):
        land_slice(log, f"{run}/slices", number, f"{run}/landing")
        run_batches(read_log_stream(spark, f"{run}/landing"), alerts.take, f"{run}/checkpoint").awaitTermination()
    alerts.end(spark)
    return alerts.alerts.whole(spark).drop("batch_id")
