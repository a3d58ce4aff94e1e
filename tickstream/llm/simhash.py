"""SimHash fingerprints of whole texts, and groups of texts whose fingerprints are close.

Close fingerprints are found by meeting in the middle: every distinct fingerprint
emits all variants within half of the greatest distance, so two close ones emit a
common variant.  The rows are shuffled on variants, and each variant links what
it has brought together through one of its fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickstream.llm.components import connected_components
from tickstream.session import materialize

#: Shingles whose bits are counted at a time.
BLOCK = 1 << 15


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """64 bits, each 1 where it is 1 in over half of the hashes of the text's word shingles; no words: 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(found) > words:
        starts, ends = starts[: 1 - words or None], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        pairs = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in pairs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def simhash(text: Column, words: int = 3, seed: int = 42) -> Column:
    """The 64-bit fingerprint of each whole text, as a long.

    Words are runs of anything but ASCII white space, with A to Z lowered.  A text
    with fewer than ``words`` words is one shingle; null and wordless texts give 0.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        rows = texts.cast(pa.binary()).to_pylist()
        return pa.array([fingerprint(row or b"", words, seed) for row in rows], pa.int64())

    return prints(text)


def _variants(prints: DataFrame, distance: int) -> DataFrame:
    """``variant``, ``print`` and whether the variant is near: within the smaller half of an odd distance."""
    masks = [
        (sum(1 << bit for bit in bits), flips <= distance // 2)
        for flips in range((distance + 1) // 2 + 1)
        for bits in combinations(range(64), flips)
    ]
    signed = [F.struct(F.lit(m - (m >> 63 << 64)).alias("mask"), F.lit(n).alias("near")) for m, n in masks]
    return prints.select("print", F.explode(F.array(*signed)).alias("m")).select(
        F.col("print").bitwiseXOR(F.col("m.mask")).alias("variant"), "print", "m.near"
    )


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (distinct longs in ``print``) within ``distance`` bits.

    A variant's fingerprints are linked through the smallest near one, which is
    close to each of them; pairs that no link names are joined through others.
    Spark takes the variants for no larger than the fingerprints, so it is told not
    to gather them on the driver for a broadcast.
    """
    variants = _variants(prints, distance)
    shared = (
        variants.groupBy("variant")
        .agg(F.min("print").alias("low"), F.max("print").alias("high"), F.min(F.expr("if(near, print, null)")).alias("a"))
        .where("low < high and a is not null")
        .select("variant", "a")
    )
    pairs = variants.join(shared.hint("merge"), "variant").select("a", F.col("print").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, distance: int = 2, seed: int = 42
) -> DataFrame:
    """Per row of ``docs``: the key, ``fingerprint`` (long) and ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked, equal ones included;
    ``component_id`` is the smallest key that links lead to.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Repeated rows stay, rows
    with a null key are grouped but never name a component unless all keys are null.
    """
    marked = materialize(docs.select(docs[key].alias(key), simhash(docs[text], words, seed).alias("fingerprint")), "simhash")
    prints = marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min(key).alias("first"))
    prints = materialize(prints, "prints")
    groups = connected_components(close_links(prints.select("print"), distance))
    placed = prints.join(groups.hint("merge"), prints["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names.hint("merge"), "component").select(F.col("print").alias("fingerprint"), "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")
