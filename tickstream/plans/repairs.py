"""Late captures added to the stored windows that missed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import parse_duration_ms, window_label
from tickstream.operators.windows import collect_windows, greatest_time, is_closed, mark_late, window_feed
from tickstream.plans import inputs
from tickstream.session import materialize, run_folder

COLUMNS = ["label", "window_start", "window_end", "ticker", "captures", "last_ts", "n_late"]
WINDOW = ["ticker", "window_start"]


def _hour(windows: DataFrame) -> DataFrame:
    return windows.withColumn("hour", F.date_format("window_start", "yyyy-MM-dd-HH"))


def write_windows(windows: DataFrame, path: str) -> None:
    """Write a new table of windows, in a folder for each hour, none with late captures yet."""
    _hour(windows.withColumn("n_late", F.lit(0).cast("bigint"))).write.partitionBy("hour").parquet(path)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COLUMNS)


def repair_windows(spark: SparkSession, captures: DataFrame, path: str, width: str = "1 minute", grace: str = "1 minute") -> int:
    """Bring the window table at ``path`` up to date with late ``captures``, and return how many windows changed.

    ``captures`` are all those the table was built from.  Windows whose late captures the table lacks are
    built again from all their captures; windows that only late ones fall in are added, once closed.  Only the
    hours with such windows are written, and they take the place of the old ones when all are complete: a
    failed run leaves the table as it was, and a second run finds nothing to do.
    """
    width_ms, grace_ms = parse_duration_ms(width), parse_duration_ms(grace)
    marked = mark_late(captures, width_ms, grace_ms).where(is_closed(F.col("window_end"), grace_ms, greatest_time(captures)))
    marked = materialize(marked, "marked")
    late = marked.where("late").groupBy(*WINDOW).agg(F.count_distinct("partition", "offset").alias("n_late"))
    stored = spark.read.parquet(path)
    known = stored.select(*WINDOW, F.col("n_late").alias("known"))
    todo = materialize(late.join(known, WINDOW, "left").where("known is null or known <> n_late").drop("known"), "todo")
    changed = todo.count()
    if changed:
        rebuilt = collect_windows(marked.join(todo.select(*WINDOW), WINDOW, "left_semi"), n_col=None).join(todo, WINDOW)
        rebuilt = _hour(rebuilt.withColumn("label", window_label(F.col("window_end")))).select(*COLUMNS, "hour")
        hours = [row.hour for row in _hour(todo).select("hour").distinct().collect()]
        same = stored.where(F.col("hour").cast("string").isin(hours)).join(todo, WINDOW, "left_anti")
        rows = materialize(same.select(*COLUMNS, "hour").unionByName(rebuilt), "repaired")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)
    return changed


def repair_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute windows of the capture log, then add to that table what they left out as late."""
    path = f"{run_folder(spark, 'repair_windows')}/windows"
    captures = inputs.capture_log_captures(spark, data_dir)
    write_windows(window_feed(captures, "1 minute", "1 minute"), path)
    repair_windows(spark, captures, path)
    return read_windows(spark, path)
