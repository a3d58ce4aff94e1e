"""A quality score for whole texts, learned from which of two documents is the better one.

Each preference pair holds a good and a bad document.  The Bradley-Terry model gives
every document a strength, linear in its features, and the chance that one document
beats another is the logistic function of the difference of strengths; so the
weights come from a logistic loss on feature differences.  The cut between keeping
and rejecting is the strength below which the training rows hold as large a share
as bad documents have there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.session import materialize

#: The score of a document whose strength is just at the cut.
CUT_SCORE = 0.3
FEATURES = 10
#: Documents of the other kind that a document is compared with.
OPPONENTS = 128
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
UPPER, DIGITS = slice(65, 91), slice(48, 58)
SPACES = [32, *range(9, 14)]
PLAIN_MARKS = [ord(c) for c in ".,;:'\"?-()"]


def features_of(text: bytes) -> list[float]:
    """Shares and sizes that tell prose from lists, shouting, symbols and repetition; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    letters, solid = counts[LETTERS].sum(), len(text) - counts[SPACES].sum()
    marks = solid - letters - counts[DIGITS].sum()
    sentences = [s.strip() for s in text.replace(b"\n", b".").split(b".") if s.strip()]
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        np.log(len(words)) / 10,
        counts[UPPER].sum() / max(letters, 1),
        (marks - counts[PLAIN_MARKS].sum()) / solid,
        counts[PLAIN_MARKS].sum() / solid,
        counts[DIGITS].sum() / solid,
        min(solid / len(words), 30) / 10,
        again / len(words),
        1 - len(set(sentences)) / max(len(sentences), 1),
        1 - np.log(len(set(words)) + 1) / np.log(len(words) + 1),
        sum(len(word) < 4 for word in words) / len(words),
    ]


def text_features(text: Column) -> Column:
    """The features of each whole text as an array of doubles; null reads as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([features_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return features(text)


def expand(features: np.ndarray) -> np.ndarray:
    """Features with their square roots, so that small shares of a fault already count."""
    return np.hstack([features, np.sqrt(np.maximum(features, 0))])


@dataclass
class QualityModel:
    """Weights of the expanded features, and the strength at the cut."""

    weights: list[float]
    cut: float

    def strength(self, features: Column) -> Column:
        n = len(self.weights) // 2
        terms = [
            features[i] * self.weights[i] + F.sqrt(F.greatest(features[i], F.lit(0.0))) * self.weights[n + i] for i in range(n)
        ]
        return sum(terms[1:], terms[0])

    def score(self, features: Column) -> Column:
        """From 0 to 1; ``CUT_SCORE`` and above means keep."""
        above = self.strength(features) - self.cut + float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
        return 1 / (1 + F.exp(-above))


#: What is learned where there is nothing to tell apart.
KEEP_ALL = QualityModel([0.0] * 2 * FEATURES, -1.0)


def preference_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Over all pairs of a good and a bad row: the sums of slopes and of curvatures of the log likelihood, and the number of pairs."""
    loses = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
    unsure = loses * (1 - loses)
    across = good.T @ unsure @ bad
    bend = (good.T * unsure.sum(axis=1)) @ good + (bad.T * unsure.sum(axis=0)) @ bad - across - across.T
    return np.concatenate([good.T @ loses.sum(axis=1) - bad.T @ loses.sum(axis=0), bend.ravel(), [loses.size]])


def climb(sums: Callable[[np.ndarray], np.ndarray], ridge: float = 1e-3) -> np.ndarray:
    """The likeliest weights, by Newton's method; ``sums`` gives the preference sums at any weights."""
    weights = np.zeros(2 * FEATURES)
    for _ in range(25):
        found = sums(weights)
        slope, bend = found[: len(weights)], found[len(weights) : -1].reshape(len(weights), -1)
        step = np.linalg.solve(bend / found[-1] + ridge * np.eye(len(weights)), slope / found[-1] - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def fit_preferences(features: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn from all pairs of a few rows held in memory; without both kinds every document is kept."""
    if not len(good) or good.all() or not good.any():
        return KEEP_ALL
    rows = expand(features)
    weights = climb(lambda at: preference_sums(rows[good], rows[~good], at))
    return QualityModel(weights.tolist(), float(np.quantile(rows @ weights, 1 - good.mean(), method="midpoint")))


def meet(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Groups of about ``OPPONENTS`` good and as many bad rows, as lists of features.

    Every row is in a group; rows of the rarer kind are in several.
    """
    copies = F.when(F.col("good"), max(bad // good, 1)).otherwise(max(good // bad, 1)).cast("int")
    placed = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    group = F.pmod(F.xxhash64("key", "copy"), F.lit(-(-max(good, bad) // OPPONENTS)))
    sides = [F.sort_array(F.collect_list(F.when(side, F.col("features")))) for side in (F.col("good"), ~F.col("good"))]
    return placed.groupBy(group.alias("group")).agg(sides[0].alias("good"), sides[1].alias("bad")).drop("group")


def summed(groups: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The preference sums of all groups; each task returns only its own sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights) * (len(weights) + 1) + 1)
        for batch in batches:
            for sides in zip(*batch.columns, strict=True):
                good, bad = (expand(side.values.flatten().to_numpy().reshape(-1, FEATURES)) for side in sides)
                total += preference_sums(good, bad, weights)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    return np.sum([row.sums for row in groups.mapInArrow(add, "sums array<double>").collect()], axis=0)


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> QualityModel:
    """Fit the model on all labelled documents.

    ``labels`` holds the key and a label that is 1 for good documents and 0 for
    bad ones; rows without a key or label are not used.  Every document is compared
    with about ``OPPONENTS`` of the other kind.
    """
    marked = labels.select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"), F.col(label).alias("label")).dropna().distinct()
    features = docs.select(docs[key].alias("key"), text_features(docs[text]).alias("features"))
    rows = materialize(features.join(marked, "key").select("key", "good", "features"), "quality_features")
    good, bad = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good or not bad:
        return KEEP_ALL
    groups = materialize(meet(rows, good, bad), "quality_groups")
    model = QualityModel(climb(lambda at: summed(groups, at)).tolist(), 0.0)
    # The cut lies between the last strength of the share of bad documents and the next one.
    shares = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]
    around = rows.agg(F.percentile_approx(model.strength(F.col("features")), shares, 100_000)).first()[0]
    return QualityModel(model.weights, sum(around) / 2)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1: keep); they replace columns of those names."""
    scored = docs.withColumn("__features", text_features(docs[text])).withColumn("score", model.score(F.col("__features")))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")).drop("__features")
