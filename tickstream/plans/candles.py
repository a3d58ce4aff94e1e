"""Price candles per ticker from the raw frame log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import floor_time
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks

MINUTE_HOUR_DAY = (60_000, 3_600_000, 86_400_000)


def candles(captures: DataFrame, widths_ms: Sequence[int] = MINUTE_HOUR_DAY) -> DataFrame:
    """Open, high, low and close of each ticker's captures in windows of each width.

    Only the shortest candles are built from captures; longer ones, whose widths must
    be multiples of the shortest, are built from those.  Captures with equal times
    count in log order.
    """
    shortest = min(widths_ms)
    if any(width % shortest for width in widths_ms):
        raise ValueError(f"candle widths must be multiples of the shortest one: {list(widths_ms)}")
    price = F.struct("ts", "partition", "offset", "tick_pos", "price")
    short = captures.groupBy("ticker", floor_time(F.col("ts"), shortest).alias("start")).agg(
        F.min(price).alias("first"), F.max(price).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.count("*").alias("n"),
    )
    windows = F.array(*[F.struct(F.lit(w).cast("bigint").alias("width_ms"), floor_time(F.col("start"), w).alias("window_start")) for w in widths_ms])
    each = short.select("*", F.explode(windows).alias("w")).select("*", "w.*")
    return each.groupBy("width_ms", "ticker", "window_start").agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("n").alias("n_prices"),
    )


def candle_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute, hour and day candles of every ticker in the frame log."""
    captures = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    return sinks.write_and_read(spark, candles(captures), f"{run_folder(spark, 'candle_feed')}/candles")
