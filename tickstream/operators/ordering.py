"""Arrival order at scale: record de-duplication, per-partition running maxima
and ordered list collection, all sharing one exchange.

A log holds an arrival order only within a partition, by offset.  Work that
follows that order is spread by *offset bucket*: ``bucket = offset div
bucket_width``.  Hash-partitioning rows on ``(partition, bucket)`` gives tasks of
bounded size even when one log partition, or one hot ticker, holds a large share
of all rows, and every later step keyed on a superset of ``(partition, bucket)``
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket.  Bounds the rows one task sorts for a running maximum and
# the size of the chunks that ordered lists are built from.
DEFAULT_BUCKET_WIDTH = 4096

BUCKET = "_bucket"


def offset_bucket(offset: Column | str = "offset", width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    col = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(col / F.lit(int(width))).cast("long")


def by_log_bucket(
    df: DataFrame,
    partition: str = "partition",
    offset: str = "offset",
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add the offset bucket and hash-partition rows on ``(partition, bucket)``."""
    return df.withColumn(BUCKET, offset_bucket(offset, width)).repartition(partition, BUCKET)


def one_per_record(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per record key.  Rows equal in the key are copies of one record
    (log replays), so which copy survives does not matter."""
    return df.dropDuplicates(list(keys))


def running_max(
    df: DataFrame,
    value: str,
    out: str,
    *,
    partition: str = "partition",
    offset: str = "offset",
    inclusive: bool = True,
    width: int = DEFAULT_BUCKET_WIDTH,
    levels: int = 2,
    bucket: str = BUCKET,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = greatest ``value`` among rows of the same ``partition`` whose
    ``offset`` is at or below (``inclusive``) or strictly below the row's own.
    Where rows that share an offset have an order of their own, ``ties`` names
    the columns that give it.

    No window ever spans a whole log partition: the rest of the row's own
    bucket comes from a window over that bucket, and the greatest value of all
    earlier buckets from the per-bucket maxima.  That prefix maximum is itself a
    running maximum over the (``width`` times smaller) per-bucket table, built
    the same way one level up; after ``levels`` levels a single window per
    partition covers ``width ** levels`` offsets per row.  Nulls are ignored;
    the result is null when no such row has a value.
    """
    if bucket not in df.columns:
        df = df.withColumn(bucket, offset_bucket(offset, width))
    bucket_max, prior_max = f"{bucket}_max", f"{bucket}_prior"
    per_bucket = df.groupBy(partition, bucket).agg(F.max(value).alias(bucket_max))
    if levels > 1:
        prior = running_max(
            per_bucket, bucket_max, prior_max, partition=partition, offset=bucket,
            inclusive=False, width=width, levels=levels - 1, bucket=f"{bucket}_up",
        ).select(partition, bucket, prior_max)
    else:
        earlier = Window.partitionBy(partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        prior = per_bucket.select(partition, bucket, F.max(bucket_max).over(earlier).alias(prior_max))
    within = Window.partitionBy(partition, bucket).orderBy(offset, *ties)
    within = (within.rowsBetween if ties else within.rangeBetween)(Window.unboundedPreceding, 0 if inclusive else -1)
    within_max = f"{bucket}_within"
    return (
        df.withColumn(within_max, F.max(value).over(within))
        .join(prior, [partition, bucket], "left")
        .withColumn(out, F.greatest(within_max, prior_max))
        .drop(within_max, prior_max)
    )


def ordered_collect(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    out: str,
    *,
    split: Sequence[str] = ("partition", BUCKET),
    flatten_lists: bool = False,
    extra: Sequence[Column] = (),
    repeats: bool = False,
) -> DataFrame:
    """One row per ``group`` with ``out`` = array of ``struct(fields)`` sorted by
    ``split`` then ``order``; copies of a row (equal in split, order and fields)
    count once, or each time with ``repeats``.

    Built in two levels so that a hot group is never sorted in one task: the
    first level collects a sorted chunk per ``group + split`` (copies removed
    map-side by ``collect_set``), the second concatenates a group's chunks in
    ``split`` order.  With ``flatten_lists`` the single field is itself an array
    and the lists are concatenated.  ``extra`` are aggregate expressions over the
    first level's ``_n`` (rows per chunk), e.g. counts.
    """
    group, order, fields, split = list(group), list(order), list(fields), list(split)
    if BUCKET in split and BUCKET not in df.columns:
        df = df.withColumn(BUCKET, offset_bucket("offset"))
    item = F.struct(*[F.col(c) for c in order + fields])

    def strip(x: Column) -> Column:
        if len(fields) == 1:
            return x[fields[0]]
        return F.struct(*[x[c].alias(c) for c in fields])

    level1 = df.groupBy(*(group + split)).agg(
        F.transform(F.array_sort((F.collect_list if repeats else F.collect_set)(item)), strip).alias("_chunk")
    )
    level1 = level1.withColumn("_n", F.size("_chunk"))
    chunk = F.struct(*[F.col(c) for c in split], F.col("_chunk").alias("_chunk"))
    merged = F.flatten(F.transform(F.array_sort(F.collect_list(chunk)), lambda x: x["_chunk"]))
    if flatten_lists:
        merged = F.flatten(merged)
    return level1.groupBy(*group).agg(merged.alias(out), *extra)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` holds.

    Evaluated by a generator instead of a filter: a filter on a decoded column
    would be pushed below the projection that decodes it, and the decoding would
    then run twice per row (once for the test, once for the output).
    """
    keep = F.when(condition, F.array(F.lit(True)))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")
