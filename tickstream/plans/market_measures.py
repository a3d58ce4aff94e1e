"""The market in few numbers: an index of all prices, and what trading each pair costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.frames import decimal_or_null
from tickstream.functions.times import add_ms, floor_time
from tickstream.plans import flatten as fl
from tickstream.plans import inputs
from tickstream.session import run_folder
from tickstream.sources import sinks

MINUTE_MS, HOUR_MS = 60_000, 3_600_000
#: A quote stands for this long at most.
STANDS_MS = 600_000


def market_index(captures: DataFrame) -> DataFrame:
    """``minute``, ``n_tickers``, ``n_active`` and ``index_value``: the mean of all tickers' latest price over their first one.

    There is a row for every minute with a price above 0.  A ticker counts from its first price on and keeps its
    latest one while it is silent.  Only changes are summed up: a ticker adds to a minute what its ratio has
    gained since its last active minute, so silent tickers cost nothing.
    """
    price = F.struct("ts", "partition", "offset", "tick_pos", "price")
    minutes = captures.where("price > 0").groupBy("ticker", floor_time(F.col("ts"), MINUTE_MS).alias("minute")).agg(
        F.min(price).alias("first"), F.max(price)["price"].alias("last")
    )
    earlier = Window.partitionBy("ticker").orderBy("minute")
    ratio = F.col("last") / F.first("first").over(earlier)["price"]
    ratios = minutes.select("minute", ratio.alias("ratio"), F.lag(ratio).over(earlier).alias("before"))
    gains = ratios.groupBy("minute").agg(
        F.count("*").alias("n_active"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("new"),
        F.sum(F.col("ratio") - F.coalesce("before", F.lit(0.0))).alias("gain"),
    )
    # One row a minute: a year has half a million, whatever the number of prices.
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    n_tickers = F.sum("new").over(so_far)
    return gains.select("minute", n_tickers.alias("n_tickers"), "n_active", (F.sum("gain").over(so_far) / n_tickers).alias("index_value"))


def quoted_spreads(ticks: DataFrame) -> DataFrame:
    """``pair_id``, ``hour``, ``quoted_us`` and ``avg_spread``: the relative gap of ask and bid, weighted by how long it stood.

    A tick is a quote if both are finite decimals above 0 and the ask is not below the bid.  It stands until the
    pair's next quote, ten minutes at most; of quotes with equal times the last in the log stands.
    """
    ask, bid = decimal_or_null(F.col("lowest_ask")), decimal_or_null(F.col("highest_bid"))
    quotes = ticks.withColumns({"ask": ask, "bid": bid}).where("bid > 0 and ask >= bid")
    spread = (F.col("ask") - F.col("bid")) / ((F.col("ask") + F.col("bid")) / 2)
    quotes = quotes.groupBy("pair_id", "ts").agg(F.max_by(spread, F.struct("partition", "offset", "tick_pos")).alias("spread"))
    # The next quote is in the same ten minutes or the following ones, else it comes too late to matter.
    quotes = quotes.withColumn("stretch", F.floor(F.unix_millis("ts") / STANDS_MS))
    firsts = quotes.groupBy("pair_id", (F.col("stretch") - 1).alias("stretch")).agg(F.min("ts").alias("following"))
    within = F.lead("ts").over(Window.partitionBy("pair_id", "stretch").orderBy("ts"))
    timed = quotes.withColumn("next", within).join(firsts, ["pair_id", "stretch"], "left")
    until = F.least(add_ms(F.col("ts"), STANDS_MS), F.coalesce("next", "following"))
    stood = timed.select("pair_id", "spread", F.unix_micros("ts").alias("start"), F.unix_micros(until).alias("end"))
    width = HOUR_MS * 1000
    hours = F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))
    parts = stood.select("*", F.explode(hours).alias("n"))
    length = F.least("end", (F.col("n") + 1) * width) - F.greatest("start", F.col("n") * width)
    return parts.withColumn("us", length).groupBy("pair_id", F.timestamp_micros(F.col("n") * width).alias("hour")).agg(
        F.sum("us").alias("quoted_us"), (F.sum(F.col("spread") * F.col("us")) / F.sum("us")).alias("avg_spread")
    )


def market_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index of the frame log's prices, minute by minute."""
    captures = fl.captures_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    return sinks.write_and_read(spark, market_index(captures), f"{run_folder(spark, 'market_index')}/index")


def quoted_spreads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each pair's average spread by hour."""
    ticks = fl.tick_rows_of(fl.decode_feed(inputs.frames(spark, data_dir)))
    return sinks.write_and_read(spark, quoted_spreads(ticks), f"{run_folder(spark, 'quoted_spreads')}/spreads")
