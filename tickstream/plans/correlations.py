"""How tickers move together: correlations of their minute price returns."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import materialize

#: A task compares two groups of about so many tickers over so many minutes.
TICKERS, MINUTES = 64, 512
#: Correlations below this size are rounding errors.
LEAST = 1e-9
SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
ENDS = ["x_first", "y_first", "x_last", "y_last"]
RANGE = ["x_min", "x_max", "y_min", "y_max"]


def minute_closes(captures: DataFrame) -> DataFrame:
    """``ticker``, ``minute`` (whole minutes since the epoch) and ``level``, the log of the last price above 0 there."""
    last = F.max(F.struct("ts", "partition", "offset", "tick_pos", "price"))["price"]
    minute = F.floor(F.unix_seconds("ts") / 60).alias("minute")
    return captures.where("price > 0").groupBy("ticker", minute).agg(F.log(last).alias("level"))


def _levels(table: pa.Table, tickers: np.ndarray) -> np.ndarray:
    """Log prices by ticker and minute; NaN where a ticker has none."""
    names, row = np.unique(tickers, return_inverse=True)
    levels = np.full((len(names), MINUTES), np.nan)
    levels[row, table["minute"].to_numpy() % MINUTES] = table["level"].to_numpy()
    return levels


def compare(x: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ``others`` that shares a minute with ``x``: its row, and the sums, ends and ranges of both's returns.

    A return is the change since the shared minute before, within these minutes.
    """
    shared = ~np.isnan(x) & ~np.isnan(others)
    rows = np.flatnonzero(shared.any(axis=1))
    shared, others = shared[rows], others[rows]
    minutes = np.arange(len(x))
    before = np.maximum.accumulate(np.where(shared, minutes, -1), axis=1)
    last, before = before[:, -1], np.hstack([np.full((len(rows), 1), -1), before[:, :-1]])
    moved, first, at = shared & (before >= 0), shared.argmax(axis=1), np.arange(len(rows))
    xs, ys = np.broadcast_to(x, others.shape), others
    dx = np.where(moved, xs - np.take_along_axis(xs, before, 1), np.nan)
    dy = np.where(moved, ys - np.take_along_axis(ys, before, 1), np.nan)
    sums = [moved.sum(axis=1), *(np.nansum(v, axis=1) for v in (dx, dy, dx * dx, dy * dy, dx * dy))]
    ends = [x[first], others[at, first], x[last], others[at, last]]
    spans = [x for d in (dx, dy) for x in (np.where(moved, d, np.inf).min(axis=1), np.where(moved, d, -np.inf).max(axis=1))]
    return rows, np.column_stack([*sums, *ends, *spans])


def return_correlations(captures: DataFrame) -> DataFrame:
    """``ticker_a``, ``ticker_b``, ``n_returns`` and ``correlation`` for every two tickers with at least three shared minutes.

    A ticker's close in a minute is its last price above 0 there.  Two tickers are compared over the minutes in which
    both have one: a return is the log of a close over that of the shared minute before.  The correlation is
    null if all returns of either are equal.

    Closes are dealt out by two groups of tickers and a stretch of minutes, so no task holds all
    tickers or a whole history.  Each stretch gives a pair's sums and its first and last
    shared closes, which join the stretches.
    """
    closes = materialize(minute_closes(captures), "closes")
    groups = ceil(closes.select("ticker").distinct().count() / TICKERS)
    own = F.pmod(F.xxhash64("ticker"), F.lit(max(groups, 1))).cast("int")
    dealt = closes.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(groups - 1, 0)))))
    dealt = dealt.select(
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), F.floor(F.col("minute") / MINUTES).alias("stretch"),
        "own", "ticker", "minute", "level",
    )

    def sum_up(table: pa.Table) -> pa.Table:
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        sides = [table.filter(pc.equal(table["own"], side)) for side in (a, b)]
        names = [side["ticker"].to_numpy(zero_copy_only=False).astype(str) for side in sides]
        first, second = (_levels(side, own) for side, own in zip(sides, names, strict=True))
        tickers = [np.unique(own) for own in names]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i, x in enumerate(first):
            # Within one group each pair comes up once.
            start = i + 1 if a == b else 0
            rows, values = compare(x, second[start:])
            found.append((np.full(len(rows), tickers[0][i]), tickers[1][start:][rows], values))
        if not found:
            return pa.Table.from_pylist([], schema)
        values = np.vstack([f[2] for f in found])
        columns = [pa.array(np.concatenate([f[side] for f in found]), pa.string()) for side in (0, 1)]
        columns += [pa.array(np.full(len(values), table["stretch"][0].as_py()), pa.int64()), *(pa.array(v) for v in values.T.astype(float))]
        return pa.Table.from_arrays(columns, schema=schema)

    numbers = [*SUMS, *ENDS, *RANGE]
    schema = pa.schema([("one", pa.string()), ("two", pa.string()), ("stretch", pa.int64()), *((name, pa.float64()) for name in numbers)])
    parts = dealt.groupBy("a", "b", "stretch").applyInArrow(sum_up, "one string, two string, stretch long, " + ", ".join(f"{n} double" for n in numbers))
    # The return from a stretch's last shared minute to the first one of the next stretch that has any.
    earlier = Window.partitionBy("one", "two").orderBy("stretch")
    parts = parts.withColumns({f"d{v}": F.col(f"{v}_first") - F.lag(f"{v}_last").over(earlier) for v in "xy"})
    dx, dy = (F.coalesce(f"d{v}", F.lit(0.0)) for v in "xy")
    steps = {"n": F.col("dx").isNotNull().cast("int"), "sx": dx, "sy": dy, "sxx": dx * dx, "syy": dy * dy, "sxy": dx * dy}
    lows = [F.min(F.least(f"{v}_min", f"d{v}")).alias(f"{v}_min") for v in "xy"]
    highs = [F.max(F.greatest(f"{v}_max", f"d{v}")).alias(f"{v}_max") for v in "xy"]
    pairs = parts.groupBy("one", "two").agg(*[F.sum(F.col(name) + step).alias(name) for name, step in steps.items()], *lows, *highs)
    n = F.col("n")
    spread = F.sqrt((n * F.col("sxx") - F.col("sx") ** 2) * (n * F.col("syy") - F.col("sy") ** 2))
    value = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / F.when(spread > 0, spread)
    value = F.when((F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max")), value)
    return pairs.where("n >= 2").select(
        F.least("one", "two").alias("ticker_a"),
        F.greatest("one", "two").alias("ticker_b"),
        n.cast("bigint").alias("n_returns"),
        F.when(F.abs(value) < LEAST, 0.0).otherwise(value).alias("correlation"),
    )


def return_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of minute returns for every two tickers of the frame log."""
    return return_correlations(fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir))))
