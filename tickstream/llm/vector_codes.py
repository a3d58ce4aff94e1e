"""Product codes of vectors, from codebooks learned with metric trees.

Vectors of whole numbers are cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  Codebooks are learned by k-means.  Rounds
don't compare every part with every entry: the parts of a chunk of vectors are held
in a tree of balls, each with the sum and count of its parts.  A ball inherits the entries that
may be nearest to some part in the ball above it and drops those that can't be; once a single
entry is left, the ball is its own as a whole, and its sum and count are all that is needed.

Trees are built middle-out by the anchors hierarchy: first about as many balls as the square
root of the number of parts, around anchors that take parts from each other, then
balls of balls up to the root, and smaller balls within each.  They are built once and
serve all rounds.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import materialize

#: Balls of up to so many distinct parts are not divided further.
LEAF = 24
#: Components beyond this size would not give exact squares and sums in 64 bits.
LARGEST = 1 << 24


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


class Tree:
    """Balls over distinct points in ``order``: ball i holds the points from ``start[i]`` to ``end[i]`` of that order.

    ``left`` and ``right`` are the balls inside (-1: none), ``total`` and ``count`` cover all copies of the points.
    """

    def __init__(self, points: np.ndarray, copies: np.ndarray) -> None:
        self.points, self.copies = points.astype(np.float64), copies
        self.order: list[np.ndarray] = []
        self.balls: list[tuple] = []
        self.placed = 0
        self.root = self.plant(np.arange(len(points)))
        order = np.concatenate(self.order)
        start, end, left, right, radius = (np.array(x) for x in zip(*[b[:5] for b in self.balls], strict=True))
        weighted = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order] * copies[order, None], axis=0)])
        counts = np.append(0, np.cumsum(copies[order]))
        self.arrays = {
            "order": order.astype(np.int32), "span": np.stack([start, end, left, right], axis=1).astype(np.int32),
            "centre": np.array([b[5] for b in self.balls]), "radius": radius,
            "total": weighted[end] - weighted[start], "count": counts[end] - counts[start],
        }

    def ball(self, start: int, left: int, right: int, centre: np.ndarray, radius: float) -> int:
        self.balls.append((start, self.placed, left, right, radius, centre))
        return len(self.balls) - 1

    def plant(self, members: np.ndarray) -> int:
        """The ball of some points, with all balls inside it."""
        own = self.points[members]
        centre = own.mean(axis=0)
        far = distances(own, centre)
        if len(members) <= LEAF:
            self.order.append(members)
            start, self.placed = self.placed, self.placed + len(members)
            return self.ball(start, -1, -1, centre, far.max())
        groups = self.anchor(members, int(far.argmax()))
        return self.join([members[g] for g in groups])

    def anchor(self, members: np.ndarray, first: int) -> list[np.ndarray]:
        """Divide points among anchors.  Each new anchor is the point farthest from its own, and takes what is nearer to it."""
        own = self.points[members]
        anchors, owner, far = [first], np.zeros(len(own), np.int64), distances(own, own[first])
        while len(anchors) < np.sqrt(len(own)):
            new = int(far.argmax())
            between = distances(own[anchors], own[new])
            # A point within half the way to the new anchor stays with its own.
            open_ = np.flatnonzero(far * 2 > between[owner])
            away = distances(own[open_], own[new])
            taken = away < far[open_]
            far[open_[taken]], owner[open_[taken]] = away[taken], len(anchors)
            anchors.append(new)
        return [g for g in (np.flatnonzero(owner == a) for a in range(len(anchors))) if len(g)]

    def join(self, groups: list[np.ndarray]) -> int:
        """Join the two balls with the smallest ball around both, again and again, then place their points in that order."""
        centres = np.array([self.points[g].mean(axis=0) for g in groups])
        radii = np.array([distances(self.points[g], c).max() for g, c in zip(groups, centres, strict=True)])
        sizes = np.array([len(g) for g in groups], dtype=np.float64)
        trees: list = [*groups]
        around = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
        np.fill_diagonal(around, np.inf)
        for _ in range(len(groups) - 1):
            a, b = divmod(int(around.argmin()), len(groups))
            centre = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
            radius = max(distances(centres[[a, b]], centre) + radii[[a, b]])
            trees[a] = (trees[a], trees[b], centre, radius)
            centres[a], radii[a], sizes[a] = centre, radius, sizes[a] + sizes[b]
            around[b], around[:, b] = np.inf, np.inf
            row = np.where(np.isinf(around[a]), np.inf, distances(centres, centre) + radii + radius)
            row[a] = np.inf
            around[a], around[:, a] = row, row
        return self.place(trees[a])

    def place(self, tree: np.ndarray | tuple) -> int:
        if not isinstance(tree, tuple):
            return self.plant(tree)
        start = self.placed
        left, right = self.place(tree[0]), self.place(tree[1])
        return self.ball(start, left, right, tree[2], tree[3])


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The first of the nearest entries for each point, by exact squares."""
    return ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)


def owned(tree: dict[str, np.ndarray], entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
    """Balls that together hold every point, with their points and the entry that is nearest to all, or to each."""
    _, kept = np.unique(entries, axis=0, return_index=True)
    todo = [(len(tree["span"]) - 1, np.sort(kept))]  # of equal entries the first counts
    while todo:
        ball, held = todo.pop()
        start, end, left, right = tree["span"][ball]
        if len(held) > 1:
            between = ((entries[held] - tree["centre"][ball]) ** 2).sum(axis=1)
            best = int(between.argmin())
            # How much nearer the best entry is than another, at least, for any point in the ball.
            apart = distances(entries[held], entries[held[best]])
            margin = between - between[best] - 2 * tree["radius"][ball] * apart
            held = held[margin <= 1e-6 * (1 + between)]
        members = tree["order"][start:end]
        if len(held) == 1:
            yield ball, members, int(held[0])
        elif left < 0:
            yield ball, members, held[nearest(tree["points"][members], entries[held])]
        else:
            todo += [(left, held), (right, held)]


def plant(numbers: np.ndarray, parts: int) -> bytes:
    """For each part position: the distinct parts of some vectors, how often and where each occurs, and their tree."""
    arrays, width = {}, numbers.shape[1] // parts
    for part in range(parts):
        own = numbers[:, part * width : (part + 1) * width]
        points, member, copies = np.unique(own, axis=0, return_inverse=True, return_counts=True)
        held = Tree(points, copies).arrays | {"points": points, "copies": copies, "member": member.ravel().astype(np.int32)}
        arrays |= {f"{name} {part}": array for name, array in held.items()}
    stored = io.BytesIO()
    np.savez(stored, **arrays)
    return stored.getvalue()


def planted(stored: bytes, parts: int) -> list[dict[str, np.ndarray]]:
    """What :func:`plant` has stored, by part position."""
    arrays = np.load(io.BytesIO(stored))
    trees: list[dict[str, np.ndarray]] = [{} for _ in range(parts)]
    for label in arrays.files:
        name, part = label.split()
        trees[int(part)][name] = arrays[label]
    return trees


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors without finite components."""
    parts = F.col(vector).cast("array<double>")
    finite = (F.size(parts) > 0) & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    large = F.raise_error(F.lit(f"vector components must be below {LARGEST // scale}")).cast("int")
    return F.when(finite, F.transform(parts, lambda x: F.when(F.abs(x) * scale < LARGEST, F.floor(x * scale).cast("int")).otherwise(large)))


def learn_round(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts nearest to it, rounded down.  Entries without parts stay.

    Tasks send sums and counts, and the driver gets one row for each entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for stored in (stored for batch in batches for stored in batch.column(0).to_pylist()):
            for part, tree in enumerate(planted(stored, len(codebooks))):
                for ball, members, entry in owned(tree, codebooks[part]):
                    if isinstance(entry, int):
                        sums[part, entry] += tree["total"][ball]
                        counts[part, entry] += tree["count"][ball]
                    else:
                        copies = tree["copies"][members]
                        np.add.at(sums[part], entry, tree["points"][members] * copies[:, None])
                        np.add.at(counts[part], entry, copies)
        part, entry = np.nonzero(counts)
        found = [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array([*sums[part, entry]], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(found, names=["part", "entry", "n", "sums"])

    found = trees.select("trees").mapInArrow(add, "part long, entry long, n long, sums array<long>")
    sums = [F.sum(F.get("sums", F.lit(place))) for place in range(codebooks.shape[2])]
    codebooks = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*sums).alias("sums")).collect():
        codebooks[row.part, row.entry] = np.array(row.sums) // row.n
    return codebooks


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row``, ``code`` and ``error`` of every vector in the trees."""
    row_type = trees.schema["rows"].dataType.elementType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            rows = batch.column(0)[i].values
            codes, errors = np.zeros((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
            for part, tree in enumerate(planted(batch.column(1)[i].as_py(), len(codebooks))):
                own = np.zeros(len(tree["points"]), np.int64)
                for _, members, entry in owned(tree, codebooks[part]):
                    own[members] = entry
                away = ((tree["points"] - codebooks[part][own]) ** 2).sum(axis=1)
                codes[:, part] = own[tree["member"]]
                errors += away[tree["member"]]
            yield pa.RecordBatch.from_arrays([rows, pa.array([*map(bytes, codes)], pa.binary()), pa.array(errors)], names=["row", "code", "error"])

    return trees.select("rows", "trees").mapInArrow(assign, f"row {row_type}, code binary, error long")


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """A code for every vector, and the codebooks that it refers to.

    Components become whole numbers, ``scale`` times themselves rounded down, and vectors are cut
    into ``parts`` equal parts.  Each position's codebook begins as that part of the ``entries``
    vectors with the smallest keys; of equally near entries the first counts.  Returned are
    ``key``, the columns to ``keep``, ``code`` (one byte for each part) and ``error``, the squared distance to
    the coded vector, and an array of codebooks by part, entry and place.

    Vectors that are null, empty or hold null or non-finite components get no row.  Repeated rows count and are
    coded each; rows with equal keys begin in the order of their numbers, those without a key last.
    An empty table gives no rows and empty codebooks.  All other vectors must have the same length, a multiple of
    ``parts``, and components below 65,536 at the usual scale, else the job fails.  The vectors of an
    Arrow batch share their trees.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code of one byte names 1 to 256 entries, not {entries}")
    rows = vectors.select(F.struct(key, *keep).alias("row"), whole_numbers(vector, scale).alias("numbers"))
    rows = materialize(rows.where("numbers is not null"), "numbers")
    first = [r.numbers for r in rows.orderBy(F.col("row")[key].asc_nulls_last(), "numbers").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    other = F.raise_error(F.lit(f"all vectors must have {size} components")).cast("array<int>")
    numbers = F.when(F.size("numbers") == size, F.col("numbers")).otherwise(other)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if len(batch)):
            own = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([own, pa.array([plant(flat.reshape(-1, size), parts)], pa.binary())], names=["rows", "trees"])

    row_type = rows.schema["row"].dataType.simpleString()
    trees = materialize(rows.select("row", numbers).mapInArrow(grow, f"rows array<{row_type}>, trees binary"), "trees")
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        codebooks = learn_round(trees, codebooks)
    return encode(trees, codebooks).select("row.*", "code", "error"), codebooks
