"""Whole Arrow batches of texts as flat byte arrays, and the words in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import materialize

# Words are separated by the space and the ASCII controls tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
#: Text whose words are hashed at once, which takes some forty bytes for each of its own.
HASHED_BYTES = 1_000_000
#: Fixed odd random weights of hashes.
NUMBERS = np.random.default_rng(13).integers(1, 1 << 63, size=4096, dtype=np.uint64) * 2 + 1


def bound_batches(spark: SparkSession, rows: int = 1500, size: str = "6m") -> None:
    """Bound what one Python task holds at a time, by rows and by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the n + 1 offsets between them; null reads as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words begin before each text's start."""
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    if len(starts) > 1 and ends[-1] - starts[0] > HASHED_BYTES:
        half = len(starts) // 2
        return np.concatenate([word_codes(data, starts[:half], ends[:half]), word_codes(data, starts[half:], ends[half:])])
    sizes = ends - starts
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = data[np.repeat(starts, sizes) + nth].astype(np.uint64) + np.uint64(1)
    # Places past the table use it again, scaled by how often it has been used.
    weights = NUMBERS[nth & 4095] * (2 * (nth >> 12) + 1).astype(np.uint64)
    return mix(np.add.reduceat(letters * weights, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def planes(numbers: np.ndarray, size: int | None = None) -> bytes:
    """The numbers' lowest bytes, then their next ones and so on, which compress well when numbers are small."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T[:size].tobytes()


def from_planes(stored: bytes, dtype: type, size: int | None = None) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    bytes_ = np.frombuffer(stored, dtype=np.uint8).reshape(size or width, -1)
    full = np.zeros((bytes_.shape[1], width), dtype=np.uint8)
    full[:, : len(bytes_)] = bytes_.T
    return full.view(dtype).ravel()


def frequent_words(texts: DataFrame, groups: int) -> list[int]:
    """The hashes of words that make up more than one in ``groups`` of all words.

    A word so frequent makes up more than half that share of the batches where it
    reaches the half share, so each batch reports only those.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(0))
            starts, ends, _ = word_bounds(data, offsets)
            codes, counts = np.unique(word_codes(data, starts, ends), return_counts=True)
            often = counts * 2 * groups >= len(starts)
            codes = np.append(codes[often].view(np.int64), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes), pa.array(np.append(counts[often], 0)), pa.array([0] * (len(codes) - 1) + [len(starts)])],
                names=["word", "n", "words"],
            )

    found = texts.mapInArrow(report, "word long, n long, words long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    found = materialize(found, "frequent_words")
    total = found.agg(F.sum("words")).first()[0] or 0
    often = found.where(F.col("n") * 2 * groups >= max(total, 1)).select("word").collect()
    return [row.word for row in often]
