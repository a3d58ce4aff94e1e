"""Stages in strict mode: a record that would be rejected stops the stage before it writes anything."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.snapshots import snapshot_feed
from tickstream.operators.windows import window_feed
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks

OUTCOME = "stage string, failed boolean, partition int, offset bigint, n_written bigint"


class RejectedRecord(ValueError):
    """A record that a stage in strict mode does not accept."""

    def __init__(self, partition: int, offset: int, reason: str) -> None:
        super().__init__(f"rejected record: partition {partition}, offset {offset}, reason {reason}")
        self.partition, self.offset, self.reason = partition, offset, reason


@dataclass(frozen=True)
class StrictStage:
    """``read`` gives a log's good records and its rejected ones; ``build`` the stage's rows from the good ones."""

    read: Callable[[SparkSession, str], tuple[DataFrame, DataFrame]]
    build: Callable[[DataFrame], DataFrame]

    def run(self, spark: SparkSession, data_dir: str, path: str) -> DataFrame:
        """Write the stage's table to ``path``, or raise :class:`RejectedRecord` for one rejected record."""
        good, rejected = self.read(spark, data_dir)
        for record in rejected.select("partition", "offset", "reason").head(1):
            raise RejectedRecord(*record)
        return sinks.write_and_read(spark, self.build(good), path)


STAGES = {
    "window": StrictStage(inputs.capture_log_split, window_feed),
    "snapshot": StrictStage(inputs.window_log_split, snapshot_feed),
}


def run_stages(spark: SparkSession, data_dir: str, run: str, stages: Mapping[str, StrictStage] = STAGES) -> DataFrame:
    """Run every stage by itself under the folder ``run``, and report one row for each.

    ``partition`` and ``offset`` name the record that stopped a stage; ``n_written`` counts the rows that it wrote.
    Errors other than rejected records are raised.
    """
    outcomes = []
    for name, stage in stages.items():
        try:
            written = stage.run(spark, data_dir, f"{run}/{name}").count()
            outcomes.append((name, False, None, None, written))
        except RejectedRecord as record:
            outcomes.append((name, True, record.partition, record.offset, 0))
    return spark.createDataFrame(outcomes, OUTCOME)


def strict_stage_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window and snapshot stages in strict mode; neither keeps the other from running."""
    return run_stages(spark, data_dir, run_folder(spark, "strict_stage_runs"))
