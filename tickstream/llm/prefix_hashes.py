"""Fingerprints of whole texts from prefix polynomial hashes.

The hash of a text's first i characters is a polynomial in them, modulo a prime.
One array of all such prefixes gives the hash of any span in two look-ups, so
spans are compared in constant time wherever they stand, and the longest common
extension of two places is found by binary search.

A fingerprint holds the hash of the whole text, then a sample of its short spans
that another text draws alike where it has the same spans: the smallest span hash
in each of 64 classes.  Comparing samples estimates how much two texts share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two primes below 2**31, so that products of residues fit 64 bits, and the polynomials' bases.
FIELDS = ((2**31 - 1, 1_000_003), (2**31 - 19, 754_974_721))
SPAN = 16
CLASSES = 64
UNUSED = "ffff"
_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, prime: int, size: int) -> np.ndarray:
    """At least ``size`` powers of the base, kept between calls."""
    known = _powers.get((base, prime), np.ones(1, dtype=np.uint64))
    while len(known) < size:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)])
        _powers[base, prime] = known
    return known


class PrefixHashes:
    """Hashes of all spans of one text, by characters."""

    def __init__(self, text: str, fields: tuple = FIELDS) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.fields, self.sums = len(codes), fields, []
        for prime, base in fields:
            terms = codes * powers(base, prime, len(codes))[: len(codes)] % np.uint64(prime)
            self.sums.append(np.append(np.uint64(0), np.cumsum(terms) % np.uint64(prime)))

    def span(self, start: np.ndarray | int, end: np.ndarray | int, field: int = 0) -> np.ndarray:
        """The hash of the characters from ``start`` to before ``end``, the same wherever they stand."""
        (prime, base), sums = self.fields[field], self.sums[field]
        back = powers(pow(base, -1, prime), prime, self.size + 1)
        return (sums[end] + np.uint64(prime) - sums[start]) % np.uint64(prime) * back[start] % np.uint64(prime)

    def same(self, start: int, other: PrefixHashes, at: int, size: int) -> bool:
        """Whether ``size`` characters from the two places are equal."""
        return all(self.span(start, start + size, f) == other.span(at, at + size, f) for f in range(len(self.fields)))

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from the two places on are equal."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(start, other, at, middle) else (low, middle - 1)
        return low


def fingerprint_of(text: str) -> str:
    """16 hexadecimal digits for the whole text, then 4 for each class of spans."""
    hashes = PrefixHashes(text)
    whole = "".join(f"{int(hashes.span(0, hashes.size, f)):08x}" for f in range(len(FIELDS)))
    sample = np.full(CLASSES, 2**64 - 1, dtype=np.uint64)
    if hashes.size:
        starts = np.arange(max(1, hashes.size - SPAN + 1))
        spans = hashes.span(starts, np.minimum(starts + SPAN, hashes.size)) * np.uint64(0x9E3779B97F4A7C15)
        spans ^= spans >> np.uint64(32)
        np.minimum.at(sample, (spans & np.uint64(CLASSES - 1)).astype(np.intp), spans)
    parts = sample * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)
    return whole + "".join(UNUSED if s == 2**64 - 1 else f"{min(int(p), 0xFFFE):04x}" for s, p in zip(sample, parts, strict=True))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; null reads as empty."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text or "") for text in texts.to_pylist()], pa.string())

    return prints(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of text that two fingerprints have in common, from 0 to 1; equal ones: 1.

    Of the classes that either text fills, the part with equal samples estimates
    the spans in both by the spans in either; the share follows from it.
    """
    pairs = [(F.substr(a, F.lit(17 + 4 * i), F.lit(4)), F.substr(b, F.lit(17 + 4 * i), F.lit(4))) for i in range(CLASSES)]
    cells = F.array(*[F.when((x == UNUSED) & (y == UNUSED), None).otherwise((x == y).cast("int")) for x, y in pairs])
    filled = F.filter(cells, lambda c: c.isNotNull())
    same = F.aggregate(filled, F.lit(0), lambda n, c: n + c)
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(2.0 * same, F.size(filled) + same), F.lit(0.0)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next smaller key; after the smallest comes the largest.

    Keys are dealt into ranges of about equal size, and each range also gets the
    first row of the next one, so ranges are ordered side by side.  A null key
    comes after all others, rows with equal keys in the order of ``columns``.
    """
    spark = rows.sparkSession
    place = F.coalesce(rows[key].cast("long"), F.lit(-(2**63)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = rows.select(place.alias("place"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(np.array(places.approxQuantile("place", steps, 0.1 / ranges) if steps else [], dtype=np.float64))

    @F.arrow_udf("int")
    def dealt(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy().astype(np.float64)), pa.int32())

    # One row a range: its first key goes to the range before it as well.
    firsts = places.select("place", dealt("place").alias("range")).groupBy("range").agg(F.max("place").alias("first"))
    firsts = sorted(firsts.collect(), key=lambda row: -row["range"])
    before = [(row["first"], firsts[i - 1]["range"]) for i, row in enumerate(firsts)]
    edges = spark.createDataFrame(before or [(0, 0)], "first long, range_before int")
    ranged = rows.withColumn("__place", place).withColumn("__range", dealt("__place"))
    ranged = ranged.join(F.broadcast(edges), F.col("__place") == F.col("first"), "left")
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("edge"))
    edge = F.struct(F.col("range_before").alias("range"), F.lit(True).alias("edge"))
    copies = F.when(F.col("first").isNull(), F.array(own)).otherwise(F.array(own, edge))
    ranged = ranged.withColumn("__copy", F.explode(copies))
    order = Window.partitionBy("__copy.range").orderBy("__copy.edge", F.desc("__place"), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return ranged.withColumns(following).where("not __copy.edge").select(*rows.columns, *following)
