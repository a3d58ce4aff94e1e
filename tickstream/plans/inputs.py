"""Loading the feed's tables from a folder of Parquet tables, as each job needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.operators.ordering import BUCKET, keep_where, offset_bucket
from tickstream.session import materialize, table_path, use_utc
from tickstream.sources.logs import read_log, read_table
from tickstream.sources.wire import decode_capture_log, decode_snapshot_log, decode_window_log


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(data_dir, "feed_frames"))


def log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(data_dir, name), binary_key=(name == "snapshot_log"))


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(data_dir, "recordings"), schemas.RECORDINGS_SCHEMA)


def sample_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(data_dir, "sample_specs"), schemas.SAMPLE_SPECS_SCHEMA)


def decoded_capture_log(spark: SparkSession, data_dir: str, bucketed: bool = True) -> DataFrame:
    """Every capture-log record decoded, with ``reason``.

    Without ``bucketed`` there is one row per record.  With it, copies of a
    record are kept and the offset bucket is added instead: later steps keyed
    on ``(partition, bucket)`` remove copies where they group anyway (a
    running maximum is unchanged by copies, and list building collects a set).
    """
    raw = log(spark, data_dir, "capture_log")
    if bucketed:
        return decode_capture_log(raw.withColumn(BUCKET, offset_bucket("offset")))
    return decode_capture_log(raw.dropDuplicates(["partition", "offset"]))


def capture_log_captures(spark: SparkSession, data_dir: str, bucketed: bool = True) -> DataFrame:
    """Decodable capture records: ``partition, offset, ticker, ts, price``.

    With ``bucketed`` copies are kept (see :func:`decoded_capture_log`) and the
    records are checkpointed, so that the running maximum and the rows it
    annotates are read once.
    """
    decoded = decoded_capture_log(spark, data_dir, bucketed)
    cols = ["partition", "offset", "ticker", "ts", "price"] + ([BUCKET] if bucketed else [])
    caps = keep_where(decoded, F.col("reason").isNull()).select(*cols)
    return materialize(caps) if bucketed else caps


def decoded_window_log(spark: SparkSession, data_dir: str, bucketed: bool = True) -> DataFrame:
    """Every window-log record decoded, with ``reason`` (copies kept when ``bucketed``)."""
    raw = log(spark, data_dir, "window_log")
    if bucketed:
        return decode_window_log(raw.withColumn(BUCKET, offset_bucket("offset")))
    return decode_window_log(raw.dropDuplicates(["partition", "offset"]))


def window_records(spark: SparkSession, data_dir: str, bucketed: bool = True) -> DataFrame:
    """Decodable window-log records, checkpointed by log bucket when ``bucketed``."""
    decoded = decoded_window_log(spark, data_dir, bucketed)
    cols = ["partition", "offset", "label", "snap_time", "window_start", "window_end", "ticker", "captures"]
    records = keep_where(decoded, F.col("reason").isNull()).select(*cols, *([BUCKET] if bucketed else []))
    return materialize(records) if bucketed else records


def decoded_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = log(spark, data_dir, "snapshot_log").dropDuplicates(["partition", "offset"])
    return decode_snapshot_log(raw)


def _split(decoded: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Decode once: write the decoded records, then read the good ones and the
    rejected ones (with their reason) from the written table."""
    bad = F.col("reason").isNotNull()
    # Raw key and value are kept for rejected records only.
    stored = materialize(
        decoded.select(*cols, F.when(bad, F.col("key")).alias("key"), F.when(bad, F.col("value")).alias("value"), "reason")
    )
    good = keep_where(stored, F.col("reason").isNull()).select(*cols)
    bad = keep_where(stored, F.col("reason").isNotNull()).select("partition", "offset", "reason", "key", "value")
    return good, bad


def capture_log_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(captures with their log bucket, rejected records) from one decode."""
    cols = ["partition", "offset", "ticker", "ts", "price", BUCKET]
    return _split(decoded_capture_log(spark, data_dir, bucketed=True), cols)


def window_log_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(window records with their log bucket, rejected records) from one decode."""
    cols = ["partition", "offset", "label", "snap_time", "window_start", "window_end", "ticker", "captures", BUCKET]
    return _split(decoded_window_log(spark, data_dir, bucketed=True), cols)
