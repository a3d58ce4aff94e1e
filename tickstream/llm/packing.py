"""Packing tokenized documents into sequences without padding or mixing documents.

A document's ids are cut into pieces whose lengths are powers of two: as many of
the longest sequence as fit, then the binary digits of the rest.  Every piece is a
sequence of its own, and sequences of one length form a bucket, so a training
batch drawn from a bucket has no padding and no sequence crosses documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tickstream.llm.merges import MergeTable, byte_symbols

#: How byte-level tokenizer files split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoding:
    """A byte-level tokenizer file whose ids follow its merges; one per Python worker."""
    table = MergeTable(path)
    letters = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(letters[c] for c in token): n for token, n in table.ids.items() if token not in table.special}
    return Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=table.special)


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids end to end, each text closed by ``end_id``, and every text's number of ids."""
    tokenizer, end = encoder(path), np.array([end_id], dtype=np.uint32)
    rows = [tokenizer.encode_to_numpy(text or "", allowed_special="all") for text in texts.to_pylist()]
    ids = np.concatenate([part for row in rows for part in (row, end)]) if rows else end[:0]
    return ids.astype("<u4"), np.array([len(row) + 1 for row in rows], dtype=np.int64)


def power_of_two_lengths(size: int, longest: int) -> list[int]:
    """``longest`` as often as it fits, then the powers of two that make up the rest, from the largest."""
    rest = size % longest
    return [longest] * (size // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id",),
    tokenizer: str | None = None,
    longest: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per sequence: the key columns, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian 32-bit token ids, ``start`` counts the document's
    ids before them, ``doc_tokens`` all of its ids with the closing ``end_id``.
    ``length`` names the bucket; write with ``partitionBy("length")`` to store
    each bucket in a folder of its own.  ``longest`` must be a power of two.
    Null and empty texts give one sequence that holds ``end_id`` alone.  Equal
    rows are packed each for itself; other columns of ``docs`` are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(*(docs[k] for k in keys), docs[text].alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), PIECES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = encode(batch.column(len(keys)), path, end_id)
            pieces = [power_of_two_lengths(int(size), longest) for size in sizes]
            owner = np.repeat(np.arange(len(pieces)), [*map(len, pieces)])
            lengths = np.fromiter((n for p in pieces for n in p), dtype=np.int64, count=len(owner))
            bounds = np.append(0, np.cumsum(lengths))
            start = bounds[:-1] - (np.cumsum(sizes) - sizes)[owner]
            stored = pa.Array.from_buffers(
                pa.large_binary(), len(owner), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]
            ).cast(pa.binary())
            columns = [batch.column(i).take(pa.array(owner)) for i in range(len(keys))]
            columns += [pa.array(start), pa.array(lengths), pa.array(sizes[owner]), stored]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, "start", "length", "doc_tokens", "ids"])

    return (
        rows.mapInArrow(cut, schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
