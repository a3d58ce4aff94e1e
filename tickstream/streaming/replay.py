"""Backfill: replay a stored log dump as a stream, slice by slice in arrival order."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.operators.ordering import BUCKET, running_max

# Log records that one micro-batch of a replay takes on average.
ROWS_PER_SLICE = 500_000_000


def stage_slices(log: DataFrame, path: str, at_least: int = 1, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """Cut the log into slices by arrival, write where they begin and end, and return how
    many slices there are: as many as the log's size asks for, or ``at_least``.

    A record's slice is set by the greatest log (write) time of its partition
    up to its offset, which never decreases along a partition: every log
    partition stays in offset order from slice to slice, copies of a record lie
    in the same slice, and the partitions advance through time side by side.
    A slice is therefore one range of offsets in each partition, and only
    offsets and times are shuffled to find it.
    """
    written = F.unix_micros("log_time")
    size = log.agg(F.count(F.lit(1)).alias("rows"), F.min(written).alias("first"), F.max(written).alias("last")).first()
    slices = max(at_least, ceil(size.rows / rows_per_slice), 1)
    first, last = size["first"] or 0, size["last"] or 0
    width = (last - first) // slices + 1
    arrival = F.unix_micros("_arrival") - F.lit(first)
    timed = running_max(log.select("partition", "offset", "log_time"), "log_time", "_arrival").drop(BUCKET)
    sliced = timed.withColumn("slice", F.floor(arrival / F.lit(width)).cast("int"))
    # Records without an offset have a slice of their own, which has no range.
    ranges = sliced.groupBy("partition", F.col("offset").isNull().alias("unplaced"), "slice")
    ranges.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).write.parquet(path)
    return slices


def land_slice(log: DataFrame, path: str, number: int, landing: str) -> None:
    """Append one slice of the ``log``, as cut in ``path``, to the folder that a stream reads."""
    ranges = log.sparkSession.read.parquet(path).where(F.col("slice") == number).withColumnRenamed("partition", "of")
    inside = F.col("offset").between(F.col("first"), F.col("last")) | (F.col("offset").isNull() & F.col("unplaced"))
    landed = log.join(F.broadcast(ranges), F.col("partition").eqNullSafe(F.col("of")) & inside, "left_semi")
    landed.write.mode("append").parquet(landing)
