"""Jobs over the raw frame log and recorded frame files.

Each job takes a SparkSession and a folder of Parquet tables and returns a
DataFrame.  Jobs that produce a stage output write it, with any quarantine,
under a fresh run folder in the session's checkpoint folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import frames as ff
from tickstream.functions.times import with_key_time
from tickstream.operators import frames as fo
from tickstream.operators.event_time import fill_event_time
from tickstream.operators.ordering import BUCKET, by_log_bucket, ordered_collect
from tickstream.operators.event_time import assign_windows
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks
from tickstream.sources.recordings import read_frame_log
from tickstream.sources.wire import export_captures



def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log with copies of a record still in it; jobs end with
    ``distinct`` on their own narrow output, which removes the copies with a
    hash aggregate instead of sorting whole frames."""
    return inputs.frames(spark, data_dir)


def flatten_feed_job(spark: SparkSession, data_dir: str, precision: str = "fraction", fill: bool = False) -> DataFrame:
    """Decode the frame log into the capture table; rejected frames go to quarantine."""
    run = run_folder(spark, "flatten_feed")
    decoded = fl.decode_feed(inputs.frames(spark, data_dir), precision, fill)
    part = sinks.write_split(spark, fl.split_rows(decoded), f"{run}/outputs")
    return part("capture").select(*fl.CAPTURE_COLUMNS)


def flatten_feed_whole_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode with whole-second key times and the partition-time fallback."""
    return flatten_feed_job(spark, data_dir, precision="second", fill=True)


def flatten_feed_fail_fast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decode: the first rejected frame fails the job and nothing is written."""
    run = run_folder(spark, "flatten_feed_fail_fast")
    decoded = fl.fail_on_rejected(fl.decode_feed(inputs.frames(spark, data_dir)))
    return sinks.write_and_read(spark, fl.captures_of(decoded), f"{run}/captures")


def tick_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full tick table of accepted frames, written partitioned by UTC date."""
    run = run_folder(spark, "tick_table")
    decoded = fl.decode_feed(inputs.frames(spark, data_dir))
    rows = fl.split_rows(decoded, tick_table=True).withColumn(
        "day", F.when(F.col("kind") == "tick", F.to_date("ts"))
    )
    rows.write.partitionBy("kind", "day").parquet(f"{run}/outputs")
    cols = ["partition", "offset", "tick_pos", "ts", *fo.tick_table_columns().keys()]
    written = spark.read.schema(rows.schema).parquet(f"{run}/outputs")
    return written.where("kind = 'tick'").select(*cols)


def frozen_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs reported frozen: how often, out of how many ticks, first and last time."""
    decoded = fl.decode_feed(inputs.frames(spark, data_dir))
    cols = fo.tick_table_columns()
    # Only the columns the report needs, one row per tick (copies once).
    ticks = fo.accepted_ticks(decoded, ["partition", "offset", "ts"]).select(
        "partition", "offset", "tick_pos", "ts",
        cols["pair_id"].alias("pair_id"), cols["is_frozen"].alias("is_frozen"),
    ).distinct()
    frozen = F.col("is_frozen")
    return (
        ticks.groupBy("pair_id")
        .agg(
            F.count(F.when(frozen, 1)).alias("n_frozen"),
            F.count(F.lit(1)).alias("n_ticks"),
            F.min(F.when(frozen, F.col("ts"))).alias("first_ts"),
            F.max(F.when(frozen, F.col("ts"))).alias("last_ts"),
        )
        .filter(F.col("n_frozen") > 0)
    )


def minute_price_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices each ticker printed in each minute, in arrival order, from raw frames."""
    # Copies of a record are removed by the list building itself (a set per chunk).
    caps = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)), dedup=False)
    wins = ordered_collect(assign_windows(caps, 60_000), ["ticker", "window_start"], ["offset", "tick_pos"], ["price"], "prices")
    return wins.select("window_start", "ticker", "prices", F.size("prices").cast("bigint").alias("n_prices"))


def export_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the capture table as a ticker-keyed JSON log."""
    run = run_folder(spark, "export_captures")
    caps = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    log = export_captures(caps).select("partition", "offset", "tick_pos", "key", "value")
    sinks.write_log(log, f"{run}/log")
    return spark.read.schema(log.schema).parquet(f"{run}/log")


def append_capture_log_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append captures to ``table`` (a new one when not given), partitioned by UTC
    date; running the same input again adds nothing."""
    caps = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir))).withColumn("day", F.to_date("ts"))
    path = table or f"{run_folder(spark, 'append_capture_log')}/captures"
    keys = ["partition", "offset", "tick_pos"]
    sinks.append_new_rows(spark, caps, path, keys)
    return spark.read.parquet(path).select(*fl.CAPTURE_COLUMNS, "day")


def read_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log read with its declared schema, one row per record."""
    return _records(spark, data_dir).distinct()


def read_frame_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded frame files as numbered lines."""
    return read_frame_log(inputs.recordings(spark, data_dir))


def flatten_recordings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode recorded frame files into tick prices; rejected lines go to quarantine."""
    run = run_folder(spark, "flatten_recordings")
    decoded = fl.decode_lines(read_frame_log(inputs.recordings(spark, data_dir)))
    part = sinks.write_split(spark, fl.recording_rows(decoded), f"{run}/outputs")
    return part("capture").select("file_name", "line_no", "tick_pos", "ticker", "price")


def stamp_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every frame by its receive (log) time in the feed's key format."""
    return fo.stamp_frames(_records(spark, data_dir)).select("partition", "offset", "key", "value").distinct()


def extract_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.extract_payloads(_records(spark, data_dir)).select("partition", "offset", "payload").distinct()


def decode_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.decode_frames(_records(spark, data_dir)).select(
        "partition", "offset", "channel", "n_ticks", "ticks"
    ).distinct()


def filter_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.filter_channel(fo.decode_frames(_records(spark, data_dir))).select(
        "partition", "offset", "n_ticks"
    ).distinct()


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = fo.filter_channel(fo.decode_frames(_records(spark, data_dir)))
    ticks = fo.explode_ticks(msgs)
    pair = F.regexp_extract("tick", r"^\[(-?(?:0|[1-9][0-9]*))[,\]]", 1)
    return with_key_time(ticks.withColumn("pair_id", F.when(pair != "", pair.try_cast("bigint"))))


def explode_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exploded(spark, data_dir).select("partition", "offset", "tick_pos", "pair_id", "ts").distinct()


def decode_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = fo.decode_ticks(_exploded(spark, data_dir).drop("pair_id"))
    return ticks.select("partition", "offset", "tick_pos", *fo.ff.TICK_FIELDS).distinct()


def to_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ticks = fo.decode_ticks(_exploded(spark, data_dir).drop("pair_id"))
    return fo.to_captures(ticks).select(*fl.CAPTURE_COLUMNS).distinct()


def validate_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every frame record; rejected ones are written to quarantine."""
    run = run_folder(spark, "validate_frames")
    decoded = fl.decode_feed(inputs.frames(spark, data_dir))
    rows = fl.status_rows(decoded)
    rows.write.partitionBy("rejected").parquet(f"{run}/statuses")
    # The quarantine is the rejected=true part of the written status table.
    written = spark.read.schema(rows.schema).parquet(f"{run}/statuses")
    return written.select("partition", "offset", "status", "rejected")


def frame_quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per hour of arrival (log time) and validation status."""
    decoded = fl.decode_feed(inputs.frames(spark, data_dir))
    per_record = decoded.select("partition", "offset", "log_time", "status").distinct()
    return per_record.groupBy(F.date_trunc("hour", "log_time").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def drop_control_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.drop_control_frames(_records(spark, data_dir)).select("partition", "offset", "key", "value").distinct()


def drop_short_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.drop_short_frames(_records(spark, data_dir), ff.SHORT_LIMIT).select(
        "partition", "offset", "key", "value"
    ).distinct()


def event_time_from_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_key_time(_records(spark, data_dir)).select("partition", "offset", "ts").distinct()


def event_time_from_key_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_key_time(_records(spark, data_dir), precision="second").select("partition", "offset", "ts").distinct()


def fill_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own whole-second key time, else the greatest earlier one of the log partition."""
    staged = by_log_bucket(inputs.frames(spark, data_dir).select("partition", "offset", "key"))
    staged = with_key_time(staged, out="own_ts", precision="second")
    filled = fill_event_time(staged, own="own_ts", out="ts").filter(F.col("ts").isNotNull())
    return filled.dropDuplicates(["partition", BUCKET, "offset"]).select("partition", "offset", "ts", "filled")
