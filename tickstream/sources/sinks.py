"""Sinks: stage outputs, quarantine tables and idempotent appends."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import materialize


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write a Parquet table.  A failed job commits nothing."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_log(
    df: DataFrame, path: str, checkpoint: str | None = None, partition_by: Sequence[str] = (),
    available_now: bool = False,
):
    """Append a stage's output to a table: a batch append, or for a streaming
    DataFrame an append-mode file sink with its checkpoint (returns the query)."""
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint location")
        writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(path)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return None


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table; this also cuts the lineage."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected records with their reason to a quarantine table."""
    rejected.write.mode("append").parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = ("day",),
) -> None:
    """Append only rows whose key is not yet in the table at ``path``.

    Re-running the same input, or retrying after a failed write (which commits
    nothing), leaves the table unchanged; a disjoint set of records adds only
    its own rows.  Only the table's partitions that the new rows fall in are
    read; their values (days) are few and go into the plan.
    """
    keys = list(dict.fromkeys(list(partition_by) + list(keys)))
    new = rows.dropDuplicates(keys)
    existing = read_if_exists(spark, path)
    if existing is not None:
        new = materialize(new, "appended")
        for column in partition_by:
            values = [r[0] for r in new.select(column).distinct().collect()]
            existing = existing.where(F.col(column).isin(values))
        new = new.join(existing.select(*keys), keys, "left_anti")
    new.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_split(spark: SparkSession, df: DataFrame, path: str, by: str = "kind") -> Callable[[str], DataFrame]:
    """Write ``df`` once, partitioned by ``by``, and return a reader of one part.

    One job thus produces several outputs (e.g. captures and quarantine) from a
    single pass over its input.  A part with no rows reads as an empty table.
    """
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    schema = df.drop(by).schema

    def part(value: str) -> DataFrame:
        location = f"{path}/{by}={value}"
        if read_if_exists(spark, location) is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(location)

    return part
