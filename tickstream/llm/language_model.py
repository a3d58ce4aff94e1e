"""Log probabilities of whole texts: by the context tree, and by word frequencies for comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.batches import flat_bytes, from_planes, planes, word_bounds, word_codes
from tickstream.llm.context_tree import (
    DEPTH, END, NEAREST, count_distinct, count_groups, distinct_strings, look_up, normal, score_forms, score_strings, unpack,
)
from tickstream.session import materialize

#: A chunk's texts have about so many bytes.  The larger it is, the fewer strings are sent twice.
CHUNK_BYTES = 8 << 20
#: A chunk's texts are counted and scored in pieces of about so many bytes, each of which takes some fifty while it is read.
PIECE_BYTES = 1 << 20


def pieces_of(texts: list[bytes | None]) -> list[bytes]:
    """The predicted forms of some texts end to end, cut between texts every ``PIECE_BYTES``."""
    forms = [*map(normal, texts)]
    begins = np.cumsum([0, *map(len, forms)])[:-1]
    firsts = np.unique(begins // PIECE_BYTES, return_index=True)[1]
    return [b"".join(forms[a:b]) for a, b in pairwise([*firsts, len(forms)])]


def chunks_of(docs: DataFrame, training: str, text: str, key: str) -> DataFrame:
    """All texts in their predicted form, several batches of them compressed in each row, numbered by its first text."""
    key_type = docs.schema[key].dataType.simpleString()

    def to_chunk(held: list[tuple[pa.RecordBatch, list[bytes]]]) -> pa.RecordBatch:
        batches = [batch for batch, _ in held]
        pieces = [*chain.from_iterable(pieces for _, pieces in held)]
        whole = pa.array([0, sum(map(len, batches))], pa.int32())
        learned = pa.concat_arrays([b.column(2).fill_null(False) for b in batches])
        near, times = distinct_strings(pieces, learned.to_numpy(zero_copy_only=False), NEAREST)
        packed = [pa.compress(forms, codec="zstd", asbytes=True) for forms in pieces]
        return pa.RecordBatch.from_arrays(
            [
                batches[0].column(0)[:1],
                pa.ListArray.from_arrays(whole, pa.concat_arrays([b.column(1) for b in batches])),
                pa.ListArray.from_arrays(whole, learned),
                pa.array([packed], pa.list_(pa.binary())),
                pa.array([[*map(len, pieces)]], pa.list_(pa.int64())),
                pa.array([near[times > 0].astype(np.int64)], pa.list_(pa.int64())),
                pa.array([times[times > 0].astype(np.int64)], pa.list_(pa.int64())),
            ],
            names=["chunk", "keys", "learned", "forms", "sizes", "near", "times"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.RecordBatch, list[bytes]]] = []
        for batch in (batch for batch in batches if len(batch)):
            held.append((batch.select([0, 1, 2]), pieces_of(batch.column(3).cast(pa.binary()).to_pylist())))
            if sum(len(piece) for _, pieces in held for piece in pieces) >= CHUNK_BYTES:
                yield to_chunk(held)
                held = []
        if held:
            yield to_chunk(held)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), docs[key], docs[training], docs[text])
    columns = f"chunk long, keys array<{key_type}>, learned array<boolean>, forms array<binary>, sizes array<long>, near array<long>, times array<long>"
    return materialize(numbered.mapInArrow(pack, columns), "chunks")


def words_of(forms: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some forms, and how many begin before each text and in all."""
    data, offsets = flat_bytes(pa.array(forms.split(END)[:-1], pa.binary()).cast(pa.string()))
    starts, ends, first = word_bounds(data, offsets)
    return word_codes(data, starts, ends), first


def count_words(chunks: DataFrame) -> DataFrame:
    """For every ``chunk``, ``words``: each group with how often the chunk's distinct words in it are learned, in order.

    ``distinct`` counts the learned words of a group, in one of its chunks alone.  A chunk
    sends each word once, so no word is a hot key.
    """
    groups = count_groups(chunks.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            codes, first = zip(*map(words_of, unpack(row)), strict=True)
            learned = np.repeat(np.array(row["learned"], dtype=bool), np.concatenate([*map(np.diff, first)]))
            every, counts = count_distinct([(np.concatenate(codes), learned)])
            group = every % np.uint64(groups)
            parts = [(g, group == g) for g in np.unique(group)]
            # A chunk without words still gets a row.
            parts = parts or [(0, slice(0))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(g) for g, _ in parts], pa.int32()),
                    pa.array([row["chunk"]] * len(parts), pa.int64()),
                    pa.array([planes(np.diff(every[p], prepend=np.uint64(0))) for _, p in parts], pa.binary()),
                    pa.array([planes(counts[p]) for _, p in parts], pa.binary()),
                ],
                names=["group", "chunk", "codes", "counts"],
            )

    def look_up(table: pa.Table) -> pa.Table:
        codes = [np.cumsum(from_planes(x, np.uint64), dtype=np.uint64) for x in table["codes"].to_pylist()]
        counts = np.concatenate([from_planes(x, np.uint32) for x in table["counts"].to_pylist()])
        bounds = np.cumsum([0, *map(len, codes)])
        every, at = np.unique(np.concatenate(codes), return_inverse=True)
        used = np.bincount(at, counts, len(every)).astype(np.int64)
        distinct = np.zeros(len(codes), np.int64)
        distinct[0] = np.count_nonzero(used)
        uses = [planes(used[at[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"chunk": table["chunk"], "group": table["group"], "uses": pa.array(uses, pa.binary()), "distinct": distinct})

    sent = chunks.select("chunk", "forms", "sizes", "learned").mapInArrow(send, "group int, chunk long, codes binary, counts binary")
    counted = sent.groupBy("group").applyInArrow(look_up, "chunk long, group int, uses binary, distinct long")
    return counted.groupBy("chunk").agg(F.collect_list(F.struct("group", "uses")).alias("words"), F.sum("distinct").alias("distinct"))


def uses_of(codes: np.ndarray, words: list[dict], groups: int) -> np.ndarray:
    """How often each of a chunk's words is learned in all, from what its groups tell."""
    distinct = np.unique(codes, return_counts=True)[0]
    uses = np.zeros(len(distinct), dtype=np.int64)
    uses[np.argsort(distinct % np.uint64(groups), kind="stable")] = np.concatenate(
        [from_planes(x["uses"], np.int64) for x in sorted(words, key=lambda x: x["group"])]
    )
    return look_up(codes, distinct, uses)


def score_texts(docs: DataFrame, training: str, text: str = "text", key: str = "doc_id", depth: int = DEPTH) -> DataFrame:
    """Score every row of ``docs``, learning from those whose boolean column ``training`` is true.

    Returns the key and ``training`` with ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens`` (all tokens in training),
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (log10 probability by the context tree).  Words have A to Z lowered.  Null and
    empty texts are an end alone.  Each row counts for itself, also if repeated.
    """
    groups = count_groups(docs.sparkSession)
    key_type = docs.schema[key].dataType.simpleString()
    chunks = chunks_of(docs, training, text, key)
    answered = chunks.join(score_strings(chunks, depth), "chunk").join(count_words(chunks), "chunk")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            chunk = batch.select(["forms", "sizes", "found", "words", "distinct"]).slice(i, 1).to_pylist()[0]
            pieces = unpack(chunk)
            codes, first = zip(*map(words_of, pieces), strict=True)
            uses = uses_of(np.concatenate(codes), chunk["words"], groups)
            sizes = np.concatenate([np.diff(f) for f in first])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            distinct = np.zeros(len(sizes), np.int64)
            distinct[0] = chunk["distinct"]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["keys"][i].values,
                    batch["learned"][i].values,
                    pa.array(sizes + 1),
                    pa.array(np.bincount(owner[uses > 0], minlength=len(sizes))),
                    pa.array(np.bincount(owner, np.log10(uses + 1.0), len(sizes)).astype(np.float64)),
                    pa.array(score_forms(pieces, chunk["found"], depth, groups)),
                    pa.array(distinct),
                ],
                names=["key", "training", "n_tokens", "n_known", "base", "score", "distinct"],
            )

    columns = f"key {key_type}, training boolean, n_tokens long, n_known long, base double, score double, distinct long"
    scored = materialize(answered.mapInArrow(score, columns).withColumnsRenamed({"key": key, "training": training}), "scores")
    learned = F.col(training)
    n, ends, distinct = scored.agg(
        F.coalesce(F.sum(F.when(learned, F.col("n_tokens"))), F.lit(0)), F.count(F.when(learned, 1)), F.coalesce(F.sum("distinct"), F.lit(0))
    ).first()
    distinct += ends > 0
    end = float(np.log10(ends + 1.0))
    return scored.select(
        key,
        training,
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + end - F.col("n_tokens") * float(np.log10(n + distinct + 1.0))).alias("base_score"),
        "score",
    )
