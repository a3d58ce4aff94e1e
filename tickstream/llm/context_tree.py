"""Scoring texts by context-tree weighting over bytes.

A byte is predicted as eight binary decisions.  For each decision there is one node
for every context of the preceding 0 to ``depth`` bytes, which counts zeros and ones
and estimates by Krichevsky-Trofimov.  A node mixes its own estimate with that of
the next longer context, in proportion to how well each has coded the training text,
so the prediction weighs all tree sources up to the full depth.  Contexts that the
training text lacks leave the prediction to the longest one that it holds.

The tree holds every context of the training text and is never in one place.  Texts are
kept in chunks; each chunk sends its distinct byte strings to groups by the two bytes
nearest the predicted one, so a group holds whole subtrees, and gets back what each
string scores.  Only the nodes of contexts of 0 and 1 bytes, at most 65,536 strings, go to
every executor; their weights are those of a tree two bytes deep.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.batches import from_planes, planes

#: At most 7: a string is a number of 64 bits, which holds a byte and those before it.
DEPTH = 6
#: Bytes of context by which strings are grouped; the nodes of shorter contexts are shared.
NEAREST = 2
END = b"\n"
LOG_GAMMA_HALF = lgamma(0.5)


def normal(text: bytes | None) -> bytes:
    """The predicted form of a text: words with A to Z lowered and one space between, then the end."""
    return b" ".join((text or b"").lower().split()) + END


def strings(forms: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the given forms with the ``depth`` bytes before it as one number, and where each form begins.

    The nearest byte before is highest and the byte itself lowest; before a form's start stand ends.
    """
    stream = np.frombuffer(END * depth + forms.replace(END, END * (depth + 1)), dtype=np.uint8)
    codes = stream.astype(np.uint64)
    for back in range(1, depth + 1):
        codes[back:] |= stream[: len(stream) - back].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    ends = np.flatnonzero(np.frombuffer(forms, dtype=np.uint8) == END[0]) + 1
    sizes = np.diff(ends, prepend=0)
    own = np.repeat(depth * np.arange(1, len(sizes) + 1), sizes) + np.arange(len(forms))
    return codes[own], ends - sizes


def without_farthest(codes: np.ndarray) -> np.ndarray:
    """The same strings with one byte of context less."""
    return codes >> np.uint64(16) << np.uint64(8) | codes & np.uint64(255)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved to where it is exact to 1e-10."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - 2 * LOG_GAMMA_HALF - log_gamma(zeros + ones + 1.0)


@dataclass
class Level:
    """Sorted strings of one length, how often each is learned, and its place among those one byte shorter."""

    codes: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray


@dataclass
class Mixture:
    """For each string, what contexts so far add to its next bit's chance.

    ``sure`` is their weighted part, ``rest`` the weight left for longer contexts, and
    ``whole`` the chance if no longer context is known.
    """

    sure: np.ndarray
    rest: np.ndarray
    whole: np.ndarray


NOTHING = Mixture(np.zeros(1), np.ones(1), np.full(1, 0.5))


def levels(codes: np.ndarray, counts: np.ndarray, longest: int, shortest: int) -> list[Level]:
    """The sorted, distinct strings with ``longest`` bytes of context and all their shorter forms, shortest first."""
    found = []
    for depth in range(longest, shortest, -1):
        fewer, at = np.unique(without_farthest(codes), return_inverse=True)
        found.append(Level(codes, counts, at))
        codes, counts = fewer, np.bincount(at, counts, len(fewer))
    above = without_farthest(codes).astype(np.int64) if shortest else np.zeros(len(codes), dtype=np.int64)
    return [*reversed([*found, Level(codes, counts, above)])]


def mix(tree: list[Level], place: int, above: Mixture, until: int) -> Mixture:
    """The chance of bit ``place`` of every string of the level ``until``, mixed over the tree's levels up to there."""
    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    longer = None
    for level in reversed(tree):
        prefix = level.codes >> np.uint64(8 - place)
        first = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(prefix))))
        bit = (level.codes >> np.uint64(7 - place) & np.uint64(1)).astype(bool)
        every, ones = np.add.reduceat(level.counts, first), np.add.reduceat(level.counts * bit, first)
        mixed, weight = log_block(every - ones, ones), np.ones(len(first))
        if longer is not None:
            alone, split = mixed, np.bincount(node[longer[0]], longer[1], len(first))
            mixed = np.logaddexp(alone, split) - np.log(2)
            weight = np.exp(alone - np.log(2) - mixed)
        longer = level.shorter[first], mixed
        same = np.where(bit, ones[node], (every - ones)[node])
        nodes.append(((same + 0.5) / (every[node] + 1), weight[node], every[node] > 0))
    for level, (own, weight, known) in zip(tree[: until + 1], reversed(nodes), strict=False):
        sure, rest, whole = (x[level.shorter] for x in (above.sure, above.rest, above.whole))
        above = Mixture(sure + rest * weight * own, rest * (1 - weight), np.where(known, sure + rest * own, whole))
    return above


def shared_nodes(codes: np.ndarray, counts: np.ndarray) -> list[Mixture]:
    """For each of the eight bits, the mixture at every string of one byte of context, learned from strings of two."""
    pairs = np.arange(1 << 16, dtype=np.uint64)
    every = np.concatenate([codes, pairs >> np.uint64(8) << np.uint64(16) | pairs & np.uint64(255)])
    every, at = np.unique(every, return_inverse=True)
    tree = levels(every, np.bincount(at, np.append(counts, np.zeros(len(pairs)))), NEAREST, 0)
    return [mix(tree, place, NOTHING, NEAREST - 1) for place in range(8)]


def log10_of(codes: np.ndarray, counts: np.ndarray, shared: list[Mixture], depth: int) -> np.ndarray:
    """Log10 probability of each string's last byte after the others; ``codes`` are sorted and hold whole subtrees."""
    tree = levels(codes, counts.astype(np.float64), depth, NEAREST)
    return sum(np.log10(mix(tree, place, shared[place], len(tree) - 1).whole) for place in range(8))


def count_distinct(pieces: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct codes of some pieces in order, and how often each occurs where it is learned.

    Each piece is merged into what is found so far, so that little more than the result is held.
    """
    every, times = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    for codes, learned in pieces:
        for own, learn in ((codes[learned], 1), (codes[~learned], 0)):
            distinct, counts = np.unique(own, return_counts=True)
            place = np.searchsorted(every, distinct)
            known = np.zeros(len(distinct), dtype=bool)
            inside = place < len(every)
            known[inside] = every[place[inside]] == distinct[inside]
            counts = counts.astype(np.uint32) * np.uint32(learn)
            times[place[known]] += counts[known]
            every = np.insert(every, place[~known], distinct[~known])
            times = np.insert(times, place[~known], counts[~known])
    return every, times


def distinct_strings(pieces: list[bytes], learned: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted strings of some forms, and how often each occurs in those that are learned from."""

    def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        done = 0
        for forms in pieces:
            codes, starts = strings(forms, depth)
            yield codes, np.repeat(learned[done : done + len(starts)], np.diff(np.append(starts, len(codes))))
            done += len(starts)

    return count_distinct(each())


def look_up(codes: np.ndarray, every: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each code; ``every`` holds all codes in order."""
    place, distinct = pd.factorize(codes)
    order = np.argsort(distinct)  # searching in order is faster
    found = np.empty(len(distinct), values.dtype)
    found[order] = values[np.searchsorted(every, distinct[order])]
    return found[place]


def group_of(codes: np.ndarray, depth: int, groups: int) -> np.ndarray:
    """The group of each string, by its nearest bytes."""
    nearest = codes >> np.uint64(8 * (depth + 1 - NEAREST))
    return (nearest * np.uint64(40503) >> np.uint64(4)) % np.uint64(groups)


def count_groups(spark: SparkSession) -> int:
    """Groups of strings: several for each shuffle partition, as a task holds one at a time."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def unpack(row: dict) -> list[bytes]:
    """The forms that a chunk keeps compressed, in pieces."""
    return [pa.decompress(forms, size, codec="zstd", asbytes=True) for forms, size in zip(row["forms"], row["sizes"], strict=True)]


def learn_shared(chunks: DataFrame) -> list[Mixture]:
    """Add up the strings with two bytes of context that all chunks have counted, which are at most 2**24."""
    counted = chunks.select(F.explode(F.arrays_zip("near", "times")).alias("x")).groupBy("x.near").agg(F.sum("x.times").alias("n")).toArrow()
    return shared_nodes(counted["near"].to_numpy().astype(np.uint64), counted["n"].to_numpy().astype(np.float64))


def score_strings(chunks: DataFrame, depth: int = DEPTH) -> DataFrame:
    """For every ``chunk``, ``found``: each group with the log10 probabilities of the chunk's strings in it, in order.

    ``chunks`` has ``chunk``, a number, ``forms``, the compressed forms of its texts in pieces, their
    ``sizes`` in bytes, ``learned``, whether each text is learned from, and ``near`` with ``times``, the learned
    strings with two bytes of context.
    """
    spark = chunks.sparkSession
    groups = count_groups(spark)
    shared = spark.sparkContext.broadcast(learn_shared(chunks))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, counts = distinct_strings(unpack(row), np.array(row["learned"], dtype=bool), depth)
                group = group_of(codes, depth, groups)
                order = np.argsort(group, kind="stable")
                bounds = np.searchsorted(group[order], np.arange(groups + 1))
                held = np.flatnonzero(np.diff(bounds))
                parts = [order[bounds[g] : bounds[g + 1]] for g in held]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(held, pa.int32()),
                        pa.array([row["chunk"]] * len(held), pa.int64()),
                        pa.array([planes(np.diff(codes[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                        pa.array([planes(counts[p]) for p in parts], pa.binary()),
                    ],
                    names=["group", "chunk", "codes", "counts"],
                )

    def score(table: pa.Table) -> pa.Table:
        codes = [np.cumsum(from_planes(x, np.uint64), dtype=np.uint64) for x in table["codes"].to_pylist()]
        counts = np.concatenate([from_planes(x, np.uint32) for x in table["counts"].to_pylist()])
        bounds = np.cumsum([0, *map(len, codes)])
        every, at = np.unique(np.concatenate(codes), return_inverse=True)
        scores = log10_of(every, np.bincount(at, counts), shared.value, depth).astype(np.float32)[at]
        blobs = [scores[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table({"chunk": table["chunk"], "group": table["group"], "scores": pa.array(blobs, pa.binary())})

    sent = chunks.select("chunk", "forms", "sizes", "learned").mapInArrow(send, "group int, chunk long, codes binary, counts binary")
    scored = sent.groupBy("group").applyInArrow(score, "chunk long, group int, scores binary")
    return scored.groupBy("chunk").agg(F.collect_list(F.struct("group", "scores")).alias("found"))


def score_forms(pieces: list[bytes], found: list[dict], depth: int, groups: int) -> np.ndarray:
    """Log10 probability of each form of a chunk, from what its strings score."""
    distinct, _ = distinct_strings(pieces, np.ones(sum(forms.count(END) for forms in pieces), dtype=bool), depth)
    order = np.argsort(group_of(distinct, depth, groups), kind="stable")
    scores = np.zeros(len(distinct))
    scores[order] = np.concatenate([np.frombuffer(x["scores"], np.float32) for x in sorted(found, key=lambda x: x["group"])])
    sums = []
    for forms in pieces:
        codes, starts = strings(forms, depth)
        sums.append(np.add.reduceat(look_up(codes, distinct, scores), starts))
    return np.concatenate(sums)
