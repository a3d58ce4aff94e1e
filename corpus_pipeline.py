"""From raw documents to training sequences: quality, near duplicates, repeated passages, packing.

Each stage takes what the stage before it kept and returns a table that the next one
reads; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.batches import bound_batches
from tickstream.llm.packing import pack_documents
from tickstream.llm.quality import learn_quality, score_quality
from tickstream.llm.simhash import near_duplicates
from tickstream.llm.suffix_groups import remove_repeats
from tickstream.session import materialize


def keeping_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``docs``, whose own columns stay even where ``change`` adds some of the same names."""
    own = {c: c if c in ("doc_id", "text") else f"__own_{c}" for c in docs.columns}
    changed = change(docs.withColumnsRenamed(own))
    return changed.select(*[changed[f"`{name}`"].alias(c) for c, name in own.items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, rejects."""
    bound_batches(spark)
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keeping_columns(docs, lambda rows: score_quality(rows, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows count one by one: different texts that share an id or have none are all kept.
    Of a group's rows with the same id, the one with the smallest hash of its text stays,
    and a row without an id stays only if no row of its group has one.
    """
    bound_batches(spark)
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), "__row")
    groups = near_duplicates(rows.select(rank.alias("rank"), "text"), key="rank", words=3, distance=2)
    first = groups.select("component_id.__row").distinct()
    return rows.join(first.hint("merge"), "__row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that a document before also holds, and drop documents left without words.

    All other text keeps its line breaks and indentation.
    """
    bound_batches(spark)
    cut = keeping_columns(docs, lambda rows: remove_repeats(rows, window=13, layout=True).where("n_words > n_removed"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of power-of-two length; no sequence crosses documents."""
    bound_batches(spark)
    return pack_documents(docs, longest=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage.__name__)
    return docs
