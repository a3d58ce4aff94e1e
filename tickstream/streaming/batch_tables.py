"""Tables that streaming stages write one batch at a time, as output and as state.

Each batch has a folder of its own, which is replaced if the batch is run again after a
failure.  A stage's state after a batch is the folder of that batch, so a stage that restarts
finds the state that fits its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstream.sources.sinks import read_if_exists

#: How far each log partition has been read: its greatest offset, write time and event time.
PROGRESS = "partition int, reached bigint, written timestamp, time timestamp"


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path`` with one folder for each batch."""

    path: str
    schema: str

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the table's columns of one batch and return them as written."""
        rows.select(*StructType.fromDDL(self.schema).names).write.mode("overwrite").parquet(self.folder(batch_id))
        return self.read(rows.sparkSession, batch_id)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder(batch_id))

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return read_if_exists(spark, self.folder(batch_id)) is not None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of the batch before.  The first batch finds what was put there to begin with, if anything."""
        if batch_id == 0 and not self.has(spark, -1):
            return spark.createDataFrame([], self.schema)
        return self.read(spark, batch_id - 1)

    def whole(self, spark: SparkSession) -> DataFrame:
        """All batches, with their ``batch_id``; no rows if none has been written."""
        schema = f"{self.schema}, batch_id bigint"
        if read_if_exists(spark, self.path) is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(f"{self.schema}, batch_id bigint").parquet(self.path)


@dataclass(frozen=True)
class Progress(BatchTable):
    """A stage's progress on its log.  It is written last, so a batch that has it is complete."""

    schema: str = PROGRESS

    def expect(self, log: DataFrame) -> None:
        """Name the log's partitions before the first batch, so that none is overlooked while it has sent nothing."""
        if not self.has(log.sparkSession, 0):
            columns = [F.lit(None).cast(kind).alias(name) for name, kind in (("reached", "bigint"), ("written", "timestamp"), ("time", "timestamp"))]
            self.write(log.select("partition").distinct().select("partition", *columns).coalesce(1), -1)

    def unread(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records beyond what earlier batches have reached.  Partitions arrive in offset order, so the others are copies.

        Progress has one row for each log partition and goes to the records, which stay where they are read:
        dealt by log partition, a batch would be in as few tasks as its log has partitions.
        """
        reached = self.before(batch.sparkSession, batch_id).select("partition", "reached")
        return batch.join(F.broadcast(reached), "partition", "left").where("reached is null or offset > reached").drop("reached")

    def after(self, records: DataFrame, batch_id: int, times: DataFrame | None = None) -> DataFrame:
        """Progress after a batch of ``records``; ``times`` are the event times ``time`` that its partitions have shown."""
        ends = {"offset": "reached", "log_time": "written"}
        rows = [records.groupBy("partition").agg(*[F.max(c).alias(name) for c, name in ends.items() if c in records.columns])]
        rows += [] if times is None else [times.groupBy("partition").agg(F.max("time").alias("time"))]
        whole = self.before(records.sparkSession, batch_id)
        for some in rows:
            whole = whole.unionByName(some, allowMissingColumns=True)
        return whole.groupBy("partition").agg(*[F.max(c).alias(c) for c in ("reached", "written", "time")]).coalesce(1)


def run_batches(source: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Give ``step`` each batch of a stream with its number.  ``available_now`` stops when all that has landed is read."""
    writer = source.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def follow(
    spark: SparkSession, progress: Progress, table: BatchTable, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Give ``step`` what another stage has written to ``table``, in whole batches: those that have their progress."""

    def read(done: DataFrame, batch_id: int) -> None:
        ids = [row.batch_id for row in done.select("batch_id").where("batch_id >= 0").distinct().collect()]
        step(table.whole(done.sparkSession).where(F.col("batch_id").isin(ids)).drop("batch_id"), batch_id)

    return run_batches(progress.stream(spark), read, checkpoint, available_now)
