"""Spelling variants: words that differ from a much more frequent word in a single letter.

Words that one edit can turn into each other are found by asymmetric chunks.  A word gives
its two halves as chunks, and every word gives, for each length that the other may have, the pieces that stand
where those halves may lie: the beginning, and the end, which one inserted or deleted letter shifts by one
place at most.  An edit leaves one half as it is, so such words always meet, and pairs that
meet are then compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import materialize

#: Letters in Latin-1: A to Z, lowered, a to z, and all from U+00C0 on.  All else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Distinct words that a task collects before it sends their counts on.
HELD_WORDS = 200_000


def split_words(text: str | None) -> list[bytes]:
    """The runs of letters in a text, in Latin-1 with A to Z lowered; one byte is one code point."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_uses: int = 5) -> DataFrame:
    """``word`` and ``n`` for every word of at least so many letters that occurs so often in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([*held.values()], pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.update(w for w in split_words(value.as_py()) if len(w) >= least_letters)
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    sent = docs.select(text).mapInArrow(count, "word string, n long")
    return sent.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def halves(word: Column, length: Column) -> tuple[Column, Column]:
    """What stands in ``word`` where the halves of a word of another ``length`` would lie: its beginning and its end."""
    first = F.floor(length / 2).cast("int")
    return F.substr(word, F.lit(1), first), F.substr(word, F.length(word) - (length - first) + 1, length - first)


def near_words(words: DataFrame) -> DataFrame:
    """Every two ``words`` that differ by exactly one inserted, deleted or replaced letter, in both orders.

    Columns are ``word``, ``near`` and ``near_n``.  Chunks carry the length of their word and which half they are.
    Words that share both halves meet at the first alone, so each pair comes up once.
    """

    def pieces(length: Column) -> Column:
        first, second = halves(F.col("word"), length)
        return F.array(*[F.struct(length.alias("length"), F.lit(half).alias("half"), piece.alias("piece")) for half, piece in ((1, first), (2, second))])

    size = F.length("word")
    chunks = words.select("word", F.inline(pieces(size)))
    grams = F.flatten(F.array(*[pieces(size + shift) for shift in (-1, 0, 1)]))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(grams))
    start = halves(F.col("word"), F.col("length"))[0]
    met = chunks.join(grams, ["length", "half", "piece"]).where((F.col("half") == 1) | ~F.startswith("near", start))
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def follow(forms: DataFrame, most: int, times: int) -> DataFrame:
    """``word`` and ``root``: the last word reached from one to its ``form``, to that one's form and so on.

    Each form is at least ``times`` as frequent as its word, which bounds the steps; a join doubles them.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    reached, steps = 1, math.log(max(most, 1), times)
    while reached < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reached *= 2
    return roots


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = 6, least_uses: int = 5, times: int = 5
) -> DataFrame:
    """Every word of the texts with the more frequent word that it is likely a variant of.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF with A to Z lowered, of at
    least ``least_letters`` letters and ``least_uses`` occurrences ``n`` in all texts.  Two are near each other if they differ by
    exactly one inserted, deleted or replaced letter: ``n_near`` counts a word's near words.  Its ``form``
    is the most frequent of them (the first in code-point order of equally frequent ones) if that occurs
    ``form_n`` times, at least ``times`` as often as the word itself; else both are null.  ``root`` is where
    forms lead to in the end, the word itself if it has none.

    Null and empty texts have no words, repeated rows count again, and an empty table gives no rows.
    Other columns are ignored.
    """
    if times < 2:
        raise ValueError(f"a form must be at least twice as frequent as its variants, not {times} times")
    words = materialize(count_words(docs, text, least_letters, least_uses), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    found = found.withColumn("form_n", F.when(-F.col("best.n") >= times * F.col("n"), -F.col("best.n")))
    found = materialize(found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))), "forms")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = follow(found.where("form is not null"), most, times)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
