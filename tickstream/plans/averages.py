"""Sliding price averages and price quantiles, both from small summaries of each minute."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.times import floor_time
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks

MINUTE = 60
#: Size of a price sketch.  Ranks are off by about 0.2%, however many sketches are merged.
SKETCH_SIZE = 1500
HOUR_AND_DAY = (60, 1440)


def moving_averages(captures: DataFrame, minutes: int = 60) -> DataFrame:
    """``ticker``, ``window_end``, ``n_prices`` and ``avg_price`` over the last ``minutes``, for every whole minute.

    There is a row for each window that holds a capture.  A capture is summed up once, with its minute; windows
    then only add minutes up, so overlap costs nothing per capture.
    """
    end = F.floor(F.unix_seconds("ts") / MINUTE) + 1
    panes = captures.groupBy("ticker", end.alias("end")).agg(F.count("price").alias("n"), F.sum("price").alias("total"))
    in_order = Window.partitionBy("ticker").orderBy("end")
    # A pane is followed by the ends of windows that hold it, up to the next pane.
    until = F.least(F.col("end") + minutes - 1, F.coalesce(F.lead("end").over(in_order) - 1, F.col("end") + minutes - 1))
    ends = panes.withColumn("until", until).select("ticker", "n", "total", F.col("end").alias("pane"), F.explode(F.sequence("end", "until")).alias("end"))
    own = F.col("pane") == F.col("end")
    window = in_order.rangeBetween(1 - minutes, 0)
    n, total = (F.sum(F.when(own, F.col(c))).over(window) for c in ("n", "total"))
    return ends.select("ticker", F.timestamp_seconds(F.col("end") * MINUTE).alias("window_end"), n.alias("n_prices"), (total / n).alias("avg_price"))


def moving_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticker's average price over the past hour, renewed every minute."""
    captures = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    return sinks.write_and_read(spark, moving_averages(captures), f"{run_folder(spark, 'moving_averages')}/averages")


def minute_sketches(captures: DataFrame) -> DataFrame:
    """``ticker``, ``minute`` and a ``sketch`` of its prices, of bounded size whatever their number."""
    minute = floor_time(F.col("ts"), MINUTE * 1000).alias("minute")
    return captures.groupBy("ticker", minute).agg(F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch"))


def price_quantiles(sketches: DataFrame, minutes: int, quantiles: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """``n_prices`` and approximate quantiles (``p05``, ...) of each ticker's prices in windows of so many whole minutes."""
    width = minutes * MINUTE * 1000
    merged = sketches.groupBy("ticker", floor_time(F.col("minute"), width).alias("window_start")).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(q * 100):02d}") for q in quantiles]
    return merged.select(F.lit(width).cast("bigint").alias("width_ms"), "ticker", "window_start", F.kll_sketch_get_n_double("sketch").alias("n_prices"), *values)


def price_quantiles_job(spark: SparkSession, data_dir: str, widths: Sequence[int] = HOUR_AND_DAY) -> DataFrame:
    """Store a summary of each ticker's prices for every minute, and answer all ``widths`` from these alone."""
    captures = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    sketches = sinks.write_and_read(spark, minute_sketches(captures), f"{run_folder(spark, 'price_quantiles')}/minutes")
    return reduce(DataFrame.union, [price_quantiles(sketches, minutes) for minutes in widths])
