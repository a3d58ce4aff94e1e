"""Prices set against the latest earlier window of their ticker: an as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.ordering import running_max
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import materialize, run_folder
from tickstream.sources import sinks

#: Rows of a ticker are compared within stretches of so many microseconds; the latest value passes from one to the next.
STRETCH = 60_000_000


def window_closes(windows: DataFrame) -> DataFrame:
    """``ticker``, ``window_end`` and ``close`` of stored windows that hold a capture; repeats of a window are one.

    The close is the price of the capture with the greatest time; of equal times the one that stands last in the log.
    """
    last = F.array_max(F.transform("captures", lambda c, i: F.struct(c["ts"].alias("ts"), F.col("partition"), F.col("offset"), i.alias("i"), c["price"].alias("price"))))
    return windows.withColumn("last", last).groupBy("ticker", "window_end").agg(F.max("last")["price"].alias("close")).where("close is not null")


def latest_before(rows: DataFrame, values: DataFrame, by: str, time: str, value: str, stretch: int = STRETCH) -> DataFrame:
    """Add ``latest`` to ``rows``: the struct ``(time, value)`` of ``values`` with the same ``by`` and the latest time up to the row's.

    Null where there is none.  ``rows`` and ``values`` both have the columns ``by`` and ``time``.  No task gets
    all rows of a key: each sees one stretch of time, and what the stretches before it end with.
    """
    place = F.unix_micros(time).alias("_place")
    known = values.select(by, place, F.struct(time, value).alias("_known"))
    both = rows.select(by, place, F.struct(*rows.columns).alias("_row")).unionByName(known, allowMissingColumns=True)
    found = running_max(both, "_known", "latest", partition=by, offset="_place", width=stretch)
    return found.where("_row is not null").select("_row.*", "latest")


def price_moves(captures: DataFrame, windows: DataFrame) -> DataFrame:
    """Every capture with the end and close of its ticker's latest window that had ended, and the ``ratio`` of both prices.

    Without such a window these are null; the ratio is null too where the close is 0.
    """
    closes = window_closes(windows).withColumnRenamed("window_end", "ts")
    moved = latest_before(captures, closes, "ticker", "ts", "close")
    window_price = F.col("latest.close")
    return moved.select(
        "partition", "offset", "tick_pos", "ticker", "ts", "price",
        F.col("latest.ts").alias("window_end"), window_price.alias("window_price"),
        (F.col("price") / F.when(window_price != 0, window_price)).alias("ratio"),
    )


def price_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the frame log's prices against the stored windows; writes the table of moves."""
    captures = materialize(fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir))), "captures")
    moves = price_moves(captures, inputs.window_records(spark, data_dir, bucketed=False))
    return sinks.write_and_read(spark, moves, f"{run_folder(spark, 'price_moves')}/moves")
