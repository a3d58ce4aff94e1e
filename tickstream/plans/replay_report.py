"""How often producers repeat themselves: copies and re-sent records of each log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.plans import inputs

LOGS = ("feed_frames", "capture_log", "window_log", "snapshot_log")


def count_repeats(log: DataFrame) -> DataFrame:
    """Per partition and hour of writing: records, their in-place copies, and records re-sent under a new offset.

    A record is re-sent when one with a smaller offset in its partition has the same key
    and value; nulls are never the same.  Contents are compared by their digests, so
    no group holds more than counts.
    """
    same = F.when(
        F.col("key").isNotNull() & F.col("value").isNotNull(),
        F.concat(*[F.unhex(F.sha2(F.col(c).cast("binary"), 256)) for c in ("key", "value")]),
    )
    rows = log.select("partition", "offset", F.date_trunc("hour", "log_time").alias("hour"), same.alias("content"))
    records = rows.groupBy("partition", "offset", "hour", "content").agg(F.count("*").alias("n"))
    # One row for each content of a partition and hour; its first record anywhere is the original.
    contents = records.groupBy("partition", "hour", "content").agg(
        F.count("*").alias("records"), F.sum("n").alias("rows"), F.min("offset").alias("offset")
    )
    first = contents.where("content is not null").groupBy("partition", "content").agg(F.min(F.struct("offset", "hour"))["hour"].alias("hour"))
    counts = contents.select(
        "partition", "hour", "records", (F.col("rows") - F.col("records")).alias("copies"),
        F.when(F.col("content").isNotNull(), F.col("records")).otherwise(0).alias("resent"),
    )
    originals = first.select("partition", "hour", F.lit(0).alias("records"), F.lit(0).alias("copies"), F.lit(-1).alias("resent"))
    return counts.union(originals).groupBy("partition", "hour").agg(
        F.sum("records").alias("n_records"), F.sum("copies").alias("n_copies"), F.sum("resent").alias("n_resent")
    )


def log_replay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and re-sent records of every log, by partition and hour."""
    reports = [count_repeats(inputs.log(spark, data_dir, name)).select(F.lit(name).alias("log"), "*") for name in LOGS]
    return reduce(DataFrame.union, reports)
