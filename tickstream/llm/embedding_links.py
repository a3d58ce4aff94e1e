"""Near-duplicate vectors by cosine, through balanced binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates make a balanced code that keeps neighbours together.  The codes are cut
into short keys, one hash table for each; vectors that share a key in any table are
compared by the cosine of the vectors themselves.  Several rotations, learned from
different starts, give as many tables as the wanted recall takes, judged by how often
signs differ between sample vectors that are just close enough.  Vectors are compared
with those of their own length; a length with few vectors has one slot for all.

Equal vectors are compared once.  A full table slot is split into blocks, and every
two blocks are compared in a task of their own, which returns sums and a few links
for each vector, not the pairs.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.components import connected_components
from tickstream.session import materialize

#: Vectors to a block, and on average to a table slot.
BLOCK, SLOT = 2000, 200
#: Pairs at the least cosine from which the number of tables is judged.
PAIRS = 2000


def learn_rotations(sample: np.ndarray, rotations: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and projections (one for each rotation) whose signs are the codes' bits."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred = unit - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    turned, draw, found = centred @ axes, np.random.default_rng(5), []
    for _ in range(rotations):
        rotation, _ = np.linalg.qr(draw.normal(size=(axes.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(turned @ rotation >= 0, 1.0, -1.0).T @ turned)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return mean, np.hstack(found)


def pairs_at(sample: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in pairs with a cosine at ``least`` or little above.

    Where the sample has few such pairs, its vectors are turned towards others of it
    until they are that close.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found, n = [], 0
    for at in range(0, len(unit), 500):
        near = unit[at : at + 500] @ unit[at:].T
        i, j = np.nonzero((near >= least) & (near < least + (1 - least) / 5))
        found.append(np.stack([i[i < j], j[i < j]]) + at)
        n += found[-1].shape[1]
        if n >= 50 * PAIRS:
            break
    draw, (i, j) = np.random.default_rng(6), np.hstack(found)
    if len(i) >= PAIRS // 10:
        some = draw.permutation(len(i))[:PAIRS]
        return unit[i[some]], unit[j[some]]
    a, b = (unit[draw.integers(len(unit), size=PAIRS)] for _ in range(2))
    across = b - (a * b).sum(axis=1, keepdims=True) * a
    size = np.linalg.norm(across, axis=1, keepdims=True)
    a, across = a[size[:, 0] > 1e-6], (across / np.maximum(size, 1e-6))[size[:, 0] > 1e-6]
    return a, least * a + np.sqrt(1 - least**2) * across


def tables_for(apart: np.ndarray, bits: int, recall: float) -> int:
    """How many tables with keys of ``bits`` bring together the share ``recall`` of pairs with these shares of signs apart."""
    missed = 1 - (1 - np.minimum(apart, 0.5)) ** bits
    low, high = 0, 1
    while (missed**high).mean() > 1 - recall:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if (missed**middle).mean() > 1 - recall else (low, middle)
    return high


def plan_tables(sample: np.ndarray, count: int, least: float, recall: float) -> tuple[int, np.ndarray, np.ndarray]:
    """Bits of a key, the mean to take off, and the projections whose signs are the keys of all tables."""
    width = sample.shape[1]
    mean, trial = learn_rotations(sample, ceil(256 / width))
    a, b = pairs_at(sample, least)
    apart = (((a - mean) @ trial >= 0) != ((b - mean) @ trial >= 0)).mean(axis=1) if len(a) else np.zeros(1)
    # Longer keys as the table grows keep slots small; more tables make up for them, unless these cost more.
    longest = min(32, width, max(4, ceil(log2(count / SLOT + 1))))
    bits = min(range(longest, 0, -1), key=lambda n: tables_for(apart, n, recall) * (SLOT + count / 2**n))
    tables = tables_for(apart, bits, recall)
    each = width // bits
    mean, projections = learn_rotations(sample, max(ceil(tables / each), ceil(tables * bits / width) + (width % bits > 0)))
    used = np.concatenate([np.arange(r * width, r * width + each * bits) for r in range(projections.shape[1] // width)])
    return bits, mean, projections[:, used]


def with_keys(classes: DataFrame, width: int, count: int, least: float, sample: int, recall: float) -> DataFrame:
    """The vectors of one length with ``keys``, their slot in each table."""
    classes = classes.where(F.size("vector") == width)
    drawn = classes.orderBy(F.xxhash64("first"), "first").limit(sample).select("vector").toArrow()["vector"]
    bits, mean, projections = plan_tables(np.array(drawn.to_pylist(), dtype=np.float64), count, least, recall)
    tables = projections.shape[1] // bits

    @F.arrow_udf("array<long>")
    def slots(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy().reshape(-1, width)
        signs = (x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ projections >= 0
        keys = signs.reshape(len(x), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * tables, pa.int32()), pa.array(keys.ravel()))

    return classes.select("first", "copies", "vector", slots("vector").alias("keys"))


def _compare(a: np.ndarray, b: np.ndarray, keys_a: np.ndarray, keys_b: np.ndarray, table: int, least: float) -> tuple[np.ndarray, ...]:
    """Rows of ``a`` and of ``b`` that are close, and which of these pairs no earlier table has brought together."""
    i, j = np.nonzero(a @ b.T >= least)
    return i, j, ~(keys_a[i, :table] == keys_b[j, :table]).any(axis=1)


def vector_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9, sample: int = 10_000, recall: float = 0.99
) -> DataFrame:
    """One row per row of ``vectors``: the key, ``n_links`` (other rows at a cosine of ``least`` or more) and ``component_id``.

    ``component_id`` is the smallest key reachable by links.  Rows whose vector is
    null, zero or has null or non-finite parts link with nothing, and vectors of
    different lengths do not link.  The codes are learned from at most ``sample``
    vectors of a length; all are indexed.  ``recall`` is the share of pairs just at
    ``least`` that the tables are to bring together; closer pairs are found more often.
    """
    spark = vectors.sparkSession
    parts = F.transform(vectors[vector], lambda x: x.cast("double") + F.lit(0.0))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = materialize(vectors.select(vectors[key].alias("id"), F.when(usable, parts).alias("vector")), "vectors")
    classes = rows.where("vector is not null and id is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes, "classes")
    lengths = classes.groupBy(F.size("vector").alias("n")).count().where(F.col("count") > BLOCK).orderBy("n").collect()
    coded = classes.where(~F.size("vector").isin([n for n, _ in lengths]))
    coded = coded.select("first", "copies", "vector", F.array(F.lit(0).cast("long")).alias("keys"))
    for width, count in lengths:
        coded = coded.union(with_keys(classes, width, count, least, sample, recall))
    coded = materialize(coded.withColumn("width", F.size("vector")), "codes")
    full = coded.select("width", F.posexplode("keys").alias("table", "slot")).groupBy("width", "table", "slot").count().where("count > 1")
    full = full.select("width", "table", "slot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = coded.select("*", F.posexplode("keys").alias("table", "slot")).join(full, ["width", "table", "slot"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    placed = placed.select("width", "table", "slot", low, high, "block", "first", "copies", "vector", "keys")

    def link(group: pa.Table) -> pa.Table:
        """Each vector's sum of links found here first, and the smallest vector that links lead to."""
        table, (a, b) = group["table"][0].as_py(), (group["low"][0].as_py(), group["high"][0].as_py())
        first, copies = group["first"].to_numpy(), group["copies"].to_numpy()
        x = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        left, right = (np.flatnonzero(group["block"].to_numpy() == block) for block in (a, b))
        i, j, new = _compare(x[left], x[right], keys[left], keys[right], table, least)
        i, j = left[i], right[j]
        apart = i < j if a == b else np.ones(len(i), dtype=bool)
        i, j, new = i[apart], j[apart], new[apart]
        links = np.bincount(i[new], copies[j[new]], len(x)) + np.bincount(j[new], copies[i[new]], len(x))
        reached = first.copy()
        while True:
            before = reached.copy()
            np.minimum.at(reached, i, before[j])
            np.minimum.at(reached, j, before[i])
            if (before == reached).all():
                break
        told = (links > 0) | (reached != first)
        return pa.table({"first": first[told], "links": links[told].astype(np.int64), "reached": reached[told]})

    found = placed.groupBy("width", "table", "slot", "low", "high").applyInArrow(link, "first long, links long, reached long")
    found = materialize(found, "vector-links")
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = coded.select("first", "copies", "vector").join(links, "first", "left")
    classes = classes.join(groups, classes["first"] == groups["node"], "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    joined = rows.join(classes, "vector", "left")
    linked = F.col("id").isNotNull()
    return joined.select(
        F.col("id").alias(key),
        F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.coalesce("component_id", "id")).cast("long").alias("component_id"),
    )
