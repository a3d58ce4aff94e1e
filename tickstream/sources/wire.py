"""Convert capture, window and snapshot tables to and from their keyed JSON logs.

Importers keep every stored row and add the decoded columns plus a ``reason``
(null when the record decodes); callers keep one row per record and send
undecodable ones to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import wire as fw
from tickstream.operators.ordering import keep_where
from tickstream.functions.times import add_ms, label_time, window_label

MINUTE_MS = 60_000


def decode_capture_log(log: DataFrame) -> DataFrame:
    """Ticker-keyed capture log to ``ticker, ts, price`` plus ``reason``.

    A record decodes when its key is not null and its value is a JSON object
    holding a whole-number ``timeStamp`` (epoch ms) and a finite ``value``.  The
    key is the ticker, unchanged.
    """
    parsed = fw.parse_capture(F.col("value"))
    staged = log.withColumn("_c", parsed)
    staged = staged.withColumns(
        {"_ms": fw.whole_ms(F.col("_c.timeStamp")), "_price": fw.finite_number(F.col("_c.value"))}
    )
    ms = F.col("_ms")
    price = F.col("_price")
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("_c").isNull(), "bad_json")
        .when(ms.isNull(), "bad_timestamp")
        .when(price.isNull(), "bad_price")
    )
    return staged.select(
        *[c for c in log.columns],
        F.col("key").alias("ticker"),
        F.timestamp_millis(ms).alias("ts"),
        price.alias("price"),
        reason.alias("reason"),
    )


def decode_window_log(log: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Label-keyed window log to ``label, snap_time, window_start, window_end,
    ticker, captures`` plus ``reason``.

    The whole key must be a label ``yyyy-MM-dd:HHmm:ss`` (UTC), which is the
    window end; the value a JSON object with a text ``ticker`` and
    ``captureWindow.captures``, a possibly empty list of valid wire captures.
    """
    parsed = fw.parse_window(F.col("value"))
    staged = log.withColumn("_w", parsed).withColumn("_t", label_time(F.col("key")))
    is_text = F.schema_of_variant("_w.ticker") == "STRING"
    staged = staged.withColumn("_ticker", F.when(is_text, F.try_variant_get("_w.ticker", "$", "string")))
    # Materialized once: the reason and the output both read the converted list.
    staged = staged.withColumn("_converted", fw.convert_captures(F.col("_w.captureWindow.captures")))
    reason = (
        F.when(F.col("_t").isNull(), "bad_label")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("_w").isNull(), "bad_json")
        .when(F.col("_ticker").isNull(), "no_ticker")
        .when(~fw.all_present(F.col("_converted")), "bad_captures")
    )
    staged = staged.withColumn("_reason", reason)
    caps = F.when(F.col("_reason").isNull(), F.col("_converted"))
    reason = F.col("_reason")
    return staged.select(
        *[c for c in log.columns],
        F.col("key").alias("label"),
        F.col("_t").alias("snap_time"),
        add_ms(F.col("_t"), -int(width_ms)).alias("window_start"),
        F.col("_t").alias("window_end"),
        F.col("_ticker").alias("ticker"),
        caps.alias("captures"),
        reason.alias("reason"),
    )


def decode_snapshot_log(log: DataFrame) -> DataFrame:
    """Snapshot log with binary keys to ``label, snap_time, snap_window_start,
    captures`` plus ``reason``.

    The key is the UTF-8 label followed by the snapshot-window start as 8
    big-endian bytes of signed epoch ms; the value a JSON object whose
    ``capture`` maps tickers to lists of valid wire captures.
    """
    label, start_ms = fw.split_snapshot_key(F.col("key"))
    staged = log.withColumns(
        {"_label": label, "_start": start_ms, "_s": fw.parse_snapshot(F.col("value"))}
    ).withColumn("_t", label_time(F.col("_label")))
    staged = staged.withColumn("_converted", fw.convert_snapshot_map(F.col("_s")))
    reason = (
        F.when(F.col("_label").isNull(), "short_key")
        .when(F.col("_t").isNull(), "bad_label")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("_s").isNull() | F.col("_s.capture").isNull(), "bad_json")
        .when(~fw.map_all_present(F.col("_converted")), "bad_captures")
    )
    staged = staged.withColumn("_reason", reason)
    caps = F.when(F.col("_reason").isNull(), F.col("_converted"))
    reason = F.col("_reason")
    return staged.select(
        *[c for c in log.columns],
        F.col("_label").alias("label"),
        F.col("_t").alias("snap_time"),
        F.timestamp_millis("_start").alias("snap_window_start"),
        caps.alias("captures"),
        reason.alias("reason"),
    )


def count_snapshot_log(log: DataFrame) -> DataFrame:
    """Asset and capture counts of each snapshot record, without decoding the
    captures: ``label, snap_window_start, n_assets, n_captures`` plus ``reason``."""
    label, start_ms = fw.split_snapshot_key(F.col("key"))
    m = fw.parse_snapshot_counts(F.col("value"))
    staged = log.withColumns({"_label": label, "_start": start_ms, "_m": m})
    staged = staged.withColumn("_t", label_time(F.col("_label")))
    reason = (
        F.when(F.col("_label").isNull(), "short_key")
        .when(F.col("_t").isNull(), "bad_label")
        .when(F.col("_m").isNull(), "bad_json")
    )
    n_captures = F.aggregate(
        F.map_values("_m"), F.lit(0).cast("bigint"),
        lambda acc, l: acc + F.coalesce(F.size(l), F.lit(0)).cast("bigint"),
    )
    return staged.select(
        *[c for c in log.columns],
        F.col("_label").alias("label"),
        F.timestamp_millis("_start").alias("snap_window_start"),
        F.size("_m").alias("n_assets"),
        n_captures.alias("n_captures"),
        reason.alias("reason"),
    )


def export_captures(captures: DataFrame) -> DataFrame:
    """Capture table to a ticker-keyed log: ``key`` = ticker, ``value`` =
    ``{"timeStamp": whole epoch ms, "value": price}``."""
    value = F.to_json(F.struct(F.unix_millis("ts").alias("timeStamp"), F.col("price").alias("value")))
    return captures.withColumns({"key": F.col("ticker"), "value": value})


def export_windows(windows: DataFrame) -> DataFrame:
    """Window table to a label-keyed log: ``key`` = label (window end), ``value`` =
    ``{"ticker": ..., "captureWindow": {"captures": [...]}}`` in list order."""
    value = F.to_json(
        F.struct(
            F.col("ticker").alias("ticker"),
            F.struct(fw.captures_to_wire(F.col("captures")).alias("captures")).alias("captureWindow"),
        )
    )
    return windows.withColumns({"key": window_label(F.col("window_end")), "value": value})


def export_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot table to a log with a binary key (UTF-8 label + 8-byte window
    start) and value ``{"capture": {ticker: [...]}}``; the snapshot time is not
    written."""
    value = F.to_json(
        F.struct(
            F.transform_values("captures", lambda k, v: fw.captures_to_wire(v)).alias("capture")
        )
    )
    return snapshots.withColumns(
        {"key": fw.snapshot_key(F.col("label"), F.col("snap_window_start")), "value": value}
    )



def import_captures(log: DataFrame) -> DataFrame:
    """Decodable records of a capture log: ``partition, offset, ticker, ts, price``."""
    decoded = decode_capture_log(log)
    return keep_where(decoded, F.col("reason").isNull()).select("partition", "offset", "ticker", "ts", "price")


def import_windows(log: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """Decodable records of a window log, bounds restored from the label."""
    decoded = decode_window_log(log, width_ms)
    return keep_where(decoded, F.col("reason").isNull()).select(
        "partition", "offset", "label", "window_start", "window_end", "ticker", "captures"
    )


def import_snapshots(log: DataFrame) -> DataFrame:
    """Decodable records of a snapshot log, the binary key split into label and start."""
    decoded = decode_snapshot_log(log)
    return keep_where(decoded, F.col("reason").isNull()).select(
        "partition", "offset", "label", "snap_time", "snap_window_start", "captures"
    )
