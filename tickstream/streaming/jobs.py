"""Streaming jobs over a folder of tables.

Each job replays the stored log into a landing folder, one slice after another
in arrival order.  After each slice its streaming queries run until they have
consumed what has landed (``availableNow``) and stop; the next slice resumes
them from their checkpoints.  The job returns the table its final stage
appended to.  The ``*_restart`` jobs stop at least twice on the way, whatever
the size of the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources.logs import read_log_stream
from tickstream.streaming import stages as st
from tickstream.streaming.batch_tables import run_batches
from tickstream.streaming.event_groups import EventGroups
from tickstream.streaming.replay import land_slice, stage_slices

STOPS = 2


def _replay(spark: SparkSession, data_dir: str, table: str, run: str, consume: Callable[[DataFrame], None], stops: int = 0) -> None:
    """Land the log slice by slice; ``consume`` runs the job's queries on what has landed."""
    log = inputs.log(spark, data_dir, table)
    for number in range(stage_slices(log, f"{run}/slices", at_least=stops + 1)):
        land_slice(log, f"{run}/slices", number, f"{run}/landing")
        consume(read_log_stream(spark, f"{run}/landing"))


def flatten_feed_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """Decode the frame log as a stream: captures and quarantine appended."""
    run = run_folder(spark, "flatten_feed_stream")
    decoder = st.FrameDecoder(f"{run}/frames")
    _replay(spark, data_dir, "feed_frames", run, lambda log: decoder.start(log, f"{run}/checkpoint").awaitTermination(), stops)
    return decoder.captures(spark)


def flatten_feed_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the streaming decode on the way and resume it from its checkpoint."""
    return flatten_feed_stream_job(spark, data_dir, STOPS)


def _group_log(
    spark: SparkSession, data_dir: str, table: str, run: str, groups: EventGroups, take: Callable[[DataFrame, int], None], stops: int
) -> EventGroups:
    """Group a whole log of captures or windows, and close the groups that its end closes."""
    groups.progress.expect(inputs.log(spark, data_dir, table))
    _replay(spark, data_dir, table, run, lambda log: run_batches(log, take, f"{run}/checkpoint").awaitTermination(), stops)
    groups.end(spark)
    return groups


def _window_capture_log(spark: SparkSession, data_dir: str, job: str, stops: int) -> EventGroups:
    run = run_folder(spark, job)
    windows = st.log_windows(f"{run}/windows")
    return _group_log(spark, data_dir, "capture_log", run, windows, st.take_captures(windows), stops)


def window_feed_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """One-minute windows (grace 1 min) of the capture log as a stream."""
    return _window_capture_log(spark, data_dir, "window_feed_stream", stops).closed.whole(spark).drop("batch_id")


def window_feed_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the window stream on the way; open windows survive in its state."""
    return window_feed_stream_job(spark, data_dir, STOPS)


def late_captures_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """Captures that come too late for their window, listed while the windows of all others are written."""
    late = _window_capture_log(spark, data_dir, "late_captures_stream", stops).late(spark)
    return late.select("partition", "offset", "ticker", "ts", "price", "stream_time")


def window_feed_stream_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a stopped and resumed window stream leaves out, with the windows that were missed."""
    late = _window_capture_log(spark, data_dir, "window_feed_stream_late_rows", STOPS).late(spark)
    return late.select("partition", "offset", "ticker", "ts", "price", F.col("group_start").alias("window_start"), "stream_time")


def snapshot_feed_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """Market snapshots of the window log as a stream."""
    run = run_folder(spark, "snapshot_feed_stream")
    snapshots = st.log_snapshots(f"{run}/snapshots")
    _group_log(spark, data_dir, "window_log", run, snapshots, st.take_windows(snapshots), stops)
    return snapshots.closed.whole(spark).drop("batch_id")


def market_feed_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """The full application as streams; returns the minute snapshots."""
    run = run_folder(spark, "market_feed_stream")
    decoder = st.FrameDecoder(f"{run}/frames")
    seconds = st.frame_windows(f"{run}/windows_1s", "1 second", "1 second")
    minutes = st.frame_windows(f"{run}/windows_1m", "1 minute", "1 minute")
    snapshots = st.log_snapshots(f"{run}/snapshots_1m")
    log = inputs.log(spark, data_dir, "feed_frames")
    seconds.progress.expect(log)
    minutes.progress.expect(log)

    def snap() -> None:
        st.follow_windows(spark, minutes, snapshots, f"{run}/checkpoints/snapshots_1m").awaitTermination()

    def consume(frames: DataFrame) -> None:
        decoder.start(frames, f"{run}/checkpoints/frames").awaitTermination()
        both = [st.follow_decoder(spark, decoder, w, f"{run}/checkpoints/{name}") for w, name in ((seconds, "windows_1s"), (minutes, "windows_1m"))]
        for query in both:
            query.awaitTermination()
        snap()

    _replay(spark, data_dir, "feed_frames", run, consume, stops)
    seconds.end(spark)
    minutes.end(spark)
    snap()
    snapshots.end(spark)
    return snapshots.closed.whole(spark).drop("batch_id")


def market_feed_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full streaming application stopped on the way and resumed."""
    return market_feed_stream_job(spark, data_dir, STOPS)


def chained_snapshot_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """Windows and snapshots in one step, so that no snapshot waits for the next minute."""
    run = run_folder(spark, "chained_snapshot_stream")
    decoder, snapshots = st.FrameDecoder(f"{run}/frames"), st.chained_snapshots(f"{run}/snapshots")
    snapshots.progress.expect(inputs.log(spark, data_dir, "feed_frames"))

    def consume(frames: DataFrame) -> None:
        decoder.start(frames, f"{run}/checkpoints/frames").awaitTermination()
        st.follow_decoder(spark, decoder, snapshots, f"{run}/checkpoints/snapshots").awaitTermination()

    _replay(spark, data_dir, "feed_frames", run, consume, stops)
    snapshots.end(spark)
    return snapshots.closed.whole(spark).drop("batch_id")


def fill_event_time_stream_job(spark: SparkSession, data_dir: str, stops: int = 0) -> DataFrame:
    """Partition-time fallback on a stream, with each partition's greatest time in its state."""
    run = run_folder(spark, "fill_event_time_stream")
    filler = st.TimeFiller(f"{run}/times")
    _replay(spark, data_dir, "feed_frames", run, lambda log: filler.start(log, f"{run}/checkpoint").awaitTermination(), stops)
    return filler.filled.whole(spark).drop("batch_id")
