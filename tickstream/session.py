"""Session conventions shared by all jobs: UTC time zone and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; labels, keys and windows are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor and the
    driver can reach.  Only a local session without the setting gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tickstream-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder name for one run of ``job`` under the checkpoint
    root; the first write to it creates it."""
    return f"{checkpoint_root(spark)}/tickstream/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    continue from the written table.

    Cuts the lineage, so that plans reading the same rows twice (e.g. a running
    maximum and the rows it annotates) compute them once; a lost executor
    re-reads the table instead of recomputing upstream.  One pass: unlike
    ``DataFrame.checkpoint``, the rows are not computed a second time to be
    saved.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tickstream/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
