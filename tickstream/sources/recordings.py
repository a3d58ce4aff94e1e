"""Recorded frame files: one frame per line, in receive order, no keys or times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.logs import read_table
from tickstream import schemas


def read_recordings(spark: SparkSession, path: str) -> DataFrame:
    """The recordings table: ``file_name, body`` (whole file text)."""
    return read_table(spark, path, schemas.RECORDINGS_SCHEMA)


def read_recording_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recorded files straight from storage, as ``file_name, body``."""
    return (
        spark.read.option("wholetext", True)
        .text(pattern)
        .select(F.input_file_name().alias("file_name"), F.col("value").alias("body"))
    )


def read_frame_log(recordings: DataFrame) -> DataFrame:
    """One row per line: ``file_name, line_no`` (from 1 within the file), ``value``.

    Lines end at LF, CRLF or a lone CR; the break is not part of the line.  The
    empty text after a final break is not a line, but other empty lines are.
    Each file is split where it lies, so files are processed in parallel.
    """
    body = F.col("body")
    lines = F.split(body, r"\r\n|\r|\n")
    ends_with_break = body.rlike(r"[\r\n]\z")
    kept = (
        F.when(body == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(lines, 1, F.size(lines) - 1))
        .otherwise(lines)
    )
    return recordings.select(
        "file_name", F.posexplode(kept).alias("_pos", "value")
    ).select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")
