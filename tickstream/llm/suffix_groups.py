"""Removal of word passages that an earlier document already holds.

Every word of every document begins a suffix, and suffixes that begin with the same
window of words repeat each other.  The corpus's suffix tree is split into subtrees by
prefixes of variable length: a suffix's prefix runs up to the word with the smallest
hash in its first window, where frequent words come last, and that word names its
group.  Neighbouring suffixes mostly share the place where their prefix ends, so they
travel together as one run of text.

Each group builds its subtree from the words themselves, by doubling the depth of its
nodes; a node with a single suffix is a leaf and is not followed.  The internal nodes
at window depth are the repeats: all their suffixes but those of the smallest document
are marked, and marks that overlap make up a maximal repeat.

Before the shuffle, a batch of documents builds the tree of its own suffixes and sends
only those of its smallest document, so a passage that very many documents hold reaches
its group once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickstream.llm.batches import (
    NUMBERS,
    flat_bytes,
    frequent_words,
    from_planes,
    mix,
    planes,
    word_bounds,
    word_codes,
)

#: Bytes of text whose suffixes one group holds in memory; runs overlap, so it reads about three times as many.
GROUP_BYTES = 1_000_000
#: Words that name the group of a suffix whose first window has frequent words only.
SEQUENCE = 6


def internal_nodes(words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The node at ``depth`` words below which each word's suffix lies; -1 where no other suffix lies below it.

    ``ends`` says where each word's text ends; suffixes shorter than ``depth`` have no node.
    """

    def number(at: np.ndarray, paths: np.ndarray) -> np.ndarray:
        _, node, sizes = np.unique(paths, return_inverse=True, return_counts=True)
        nodes = np.full(len(words), -1, dtype=np.int64)
        nodes[at] = np.where(sizes[node] > 1, node, -1)
        return nodes

    nodes, reached = number(np.arange(len(words)), words), 1
    while reached < depth:
        # Two overlapping or adjoining paths of the depth reached make a longer one.
        step = min(reached, depth - reached)
        at = np.flatnonzero(nodes >= 0)
        at = at[at + reached + step <= ends[at]]
        at = at[nodes[at + step] >= 0]
        nodes, reached = number(at, nodes[at] * len(words) + nodes[at + step]), reached + step
    return nodes


def after_smallest(nodes: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which suffixes have a node that a smaller key shares."""
    shared = np.flatnonzero(nodes >= 0)
    smallest = np.full(nodes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, nodes[shared], key[shared])
    later = np.zeros(len(nodes), dtype=bool)
    later[shared] = key[shared] > smallest[nodes[shared]]
    return later


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each value and the ``size`` - 1 after it, as far as there are any."""
    reached = 1
    while reached < size:
        step = min(reached, size - reached)
        values = np.append(np.minimum(values[:-step], values[step:]), values[-step:])
        reached += step
    return values


def prefix_ends(words: np.ndarray, window: int, frequent: np.ndarray) -> np.ndarray:
    """What ends the prefix of each suffix: a word, or a sequence of words where all in the window are frequent."""
    if len(words) < window:
        return words
    last = np.uint64(63)
    least = sliding_least(words >> np.uint64(1) | np.isin(words, frequent).astype(np.uint64) << last, window)
    crowded = least >> last == 1
    if crowded.any():
        size = min(SEQUENCE, window)
        padded = np.append(words, np.zeros(size, dtype=np.uint64))
        codes = mix(sum(padded[i : len(words) + i] * NUMBERS[i] for i in range(size)))
        least = np.where(crowded, sliding_least(codes, window - size + 1), least)
    return mix(least)


def store_marks(key: np.ndarray, tag: np.ndarray, place: np.ndarray, parts: int) -> tuple[list[int], list[bytes]]:
    """Marked places as one blob for each part of the texts."""
    part = (key ^ tag) % parts
    order = np.lexsort((place, tag, key, part))
    columns = [key[order], tag[order].astype(np.int32), place[order].astype(np.uint32)]
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    held = np.flatnonzero(np.diff(bounds))
    cut = [[c[bounds[p] : bounds[p + 1]] for c in columns] for p in held]
    return held.tolist(), [b"".join(planes(np.diff(c, prepend=c.dtype.type(0))) for c in blob) for blob in cut]


def read_marks(blobs: list[bytes]) -> dict[tuple[int, int], np.ndarray]:
    """The marked places of each text, by its key and tag."""
    columns: list[list[np.ndarray]] = [[], [], []]
    for blob in blobs:
        n = len(blob) // 16
        for column, a, b, dtype in zip(columns, (0, 8, 12), (8, 12, 16), (np.int64, np.int32, np.uint32), strict=True):
            column.append(np.cumsum(from_planes(blob[a * n : b * n], dtype), dtype=dtype))
    if not blobs:
        return {}
    key, tag, place = map(np.concatenate, columns)
    order = np.lexsort((tag, key))
    key, tag, place = key[order], tag[order], place[order]
    first = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(tag) != 0)))
    names = zip(key[first].tolist(), tag[first].tolist(), strict=True)
    return dict(zip(names, np.split(place, first[1:]), strict=True))


def repeated_places(rows: DataFrame, window: int, groups: int, parts: int, frequent: list[int]) -> DataFrame:
    """``part`` and ``marks``: where windows begin that a smaller key's text holds too.

    ``rows`` has a long ``key``, an int ``tag`` and the text.
    """
    often = np.array(frequent, dtype=np.int64).view(np.uint64)
    names = ["group", "part", "marks", "runs", "words"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each group that the batch has suffixes for, and rows of places that the batch settles itself."""
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            key, tag = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, offsets = flat_bytes(batch.column(2))
            starts, ends, first = word_bounds(data, offsets)
            words = word_codes(data, starts, ends)
            row = np.repeat(np.arange(len(key)), np.diff(first))
            later = after_smallest(internal_nodes(words, first[1:][row], window), key[row])
            at = np.flatnonzero(later)
            held, marks = store_marks(key[row[at]], tag[row[at]], at - first[row[at]], parts)
            rest = pa.nulls(len(held), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p % groups for p in held], pa.int32()), pa.array(held, pa.int32()), pa.array(marks, pa.binary()), rest, rest],
                names=names,
            )
            at = np.flatnonzero(~later & (np.arange(len(words)) + window <= first[1:][row]))
            group = (prefix_ends(words, window, often)[at] % np.uint64(groups)).astype(np.int32)
            if not len(at):
                continue
            # Neighbours of one group are one run, which ends with the last one's window.
            cut = (np.diff(at) != 1) | (np.diff(group) != 0) | (np.diff(row[at]) != 0)
            new, final = np.flatnonzero(np.append(True, cut)), np.flatnonzero(np.append(cut, True))
            order = np.argsort(group[new], kind="stable")
            new, final = new[order], final[order]
            group, begin, end = group[new], starts[at[new]], ends[at[final] + window - 1]
            about = [key[row[at[new]]], tag[row[at[new]]], (at[new] - first[row[at[new]]]).astype(np.uint32), (end - begin).astype(np.uint32)]
            bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
            whole, begin, end = data.tobytes(), begin.tolist(), end.tolist()
            runs, texts = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                runs.append(b"".join(planes(column[a:b]) for column in about))
                texts.append(pack(b"".join([whole[i:j] for i, j in zip(begin[a:b], end[a:b], strict=True)])))
            rest = [pa.nulls(len(runs), pa.int32()), pa.nulls(len(runs), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(group[bounds[:-1]]), *rest, pa.array(runs, pa.binary()), pa.array(texts, pa.binary())], names=names)

    def subtree(table: pa.Table) -> pa.Table:
        """The suffixes under the group's internal nodes at window depth that are not of their node's smallest text."""
        sent = table.filter(pa.compute.is_valid(table["runs"]))
        settled = table.filter(pa.compute.is_null(table["runs"])).select(["part", "marks"])
        if not len(sent):
            return settled
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for about in sent["runs"].to_pylist():
            n = len(about) // 20
            for column, a, b, dtype in zip(columns, (0, 8, 12, 16), (8, 12, 16, 20), (np.int64, np.int32, np.uint32, np.uint32), strict=True):
                column.append(from_planes(about[a * n : b * n], dtype))
        key, tag, place, sizes = map(np.concatenate, columns)
        unpack = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(b"".join([unpack(words.as_py()) for words in sent["words"]]), dtype=np.uint8)
        starts, ends, first = word_bounds(data, np.append(0, np.cumsum(sizes, dtype=np.int64)))
        run = np.repeat(np.arange(len(key)), np.diff(first))
        nodes = internal_nodes(word_codes(data, starts, ends), first[1:][run], window)
        at = np.flatnonzero(after_smallest(nodes, key[run]))
        run = run[at]
        held, marks = store_marks(key[run], tag[run], place[run] + at - first[run], parts)
        return pa.concat_tables([settled, pa.table([pa.array(held, pa.int32()), pa.array(marks, pa.binary())], names=["part", "marks"])])

    sent = rows.mapInArrow(send, "group int, part int, marks binary, runs binary, words binary")
    return sent.groupBy("group").applyInArrow(subtree, "part int, marks binary")


def kept_words(size: int, window: int, places: np.ndarray) -> np.ndarray:
    """Which of a text's words lie in none of the windows that begin at ``places``."""
    change = np.zeros(size + 1, dtype=np.int64)
    at = np.unique(places).astype(np.int64)
    change[at] += 1
    change[at + window] -= 1
    return np.cumsum(change[:-1]) == 0


def without(text: str | None, window: int, places: np.ndarray | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by one space."""
    words = (text or "").encode().split()
    if places is None:
        return len(words), 0, b" ".join(words).decode()
    keep = kept_words(len(words), window, places)
    return len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist())).decode()


def closed_gap(before: bytes, after: bytes) -> bytes:
    """The white space left where a passage between two gaps goes: the wider break, then the next word's indentation."""
    if b"\n" not in after:
        return before
    wider = max(after, before, key=lambda gap: gap.count(b"\n"))
    return wider[: wider.rindex(b"\n") + 1] + after[after.rindex(b"\n") + 1 :]


def cut_out(text: str | None, window: int, places: np.ndarray | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the text with all white space but that around removed passages."""
    if places is None:
        return len((text or "").encode().split()), 0, text or ""
    whole = (text or "").encode()
    starts, ends, _ = word_bounds(np.frombuffer(whole, dtype=np.uint8), np.array([0, len(whole)]))
    keep = kept_words(len(starts), window, places)
    if not keep.any():
        return len(keep), len(keep), ""
    # Passages alternate between kept and removed; each begins at one of these words.
    turns = np.flatnonzero(np.diff(keep, prepend=~keep[:1])).tolist()
    parts, gap = [], whole[: starts[0]]
    for a, b in zip(turns, [*turns[1:], len(keep)], strict=True):
        after = whole[ends[b - 1] : starts[b] if b < len(keep) else len(whole)]
        if keep[a]:
            parts += [gap, whole[starts[a] : ends[b - 1]]]
            gap = after
        else:
            gap = closed_gap(gap, after) if b < len(keep) else after
    return len(keep), int(len(keep) - keep.sum()), b"".join([*parts, gap]).decode()


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 13, layout: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_words`` and ``n_removed`` added.

    A word goes if it lies in ``window`` consecutive words that also stand in a row
    with a smaller key; what is repeated is judged on the texts as given.  Words are
    runs of anything but ASCII white space, and those kept are joined by one space.
    With ``layout``, white space stays as it is except around what is cut, so texts
    without repeats stay the same byte for byte.
    Null texts become empty.  Rows with a null key stay whole and are compared with
    none; rows with equal keys do not cut each other.  Columns named ``n_words`` or
    ``n_removed`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    number, tag = docs[key].cast("long"), F.hash(docs[text])
    rows = docs.where(docs[key].isNotNull() & docs[text].isNotNull()).select(number.alias("key"), tag.alias("tag"), docs[text])
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(least, size // GROUP_BYTES)
    frequent = frequent_words(rows.select(text), groups)
    marks = repeated_places(rows, window, groups, groups, frequent)
    # Texts are dealt by key and tag, so that many copies of one text are spread too.
    part = F.pmod(F.coalesce(number, F.lit(0)).bitwiseXOR(tag.cast("long")), F.lit(groups)).cast("int")
    dealt = docs.select(part.alias("__part"), number.alias("__key"), tag.alias("__tag"), *docs.columns)
    own = docs.schema.names
    shorten = cut_out if layout else without

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        places = read_marks(marks["marks"].to_pylist())
        names = zip(texts["__key"].to_pylist(), texts["__tag"].to_pylist(), strict=True)
        done = [shorten(t.as_py(), window, places.get(name)) for t, name in zip(texts[text], names, strict=True)]
        n_words, n_removed, kept = zip(*done, strict=True) if done else ((), (), ())
        columns = [pa.array(kept, pa.string()) if c == text else texts[c] for c in own]
        return pa.table([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=[*own, "n_words", "n_removed"])

    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return dealt.groupBy("__part").cogroup(marks.groupBy("part")).applyInArrow(cut, schema)
