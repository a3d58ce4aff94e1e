"""Declared schemas of the feed's tables and wire forms.

Nothing is inferred: every reader declares its columns and fails on files whose
columns do not fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One log record: (partition, offset) names it; offsets rise in arrival order
# within a partition.  ``log_time`` is the record's write time on the log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)

# The snapshot log differs only in its binary key (label bytes + 8-byte start).
BINARY_KEY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)

RECORDINGS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]
)

SAMPLE_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.StringType()),
        T.StructField("assets", T.ArrayType(T.StringType())),
        T.StructField("session_start", T.StringType()),
        T.StructField("session_end", T.StringType()),
        T.StructField("interval_ms", T.LongType()),
        T.StructField("session_date", T.DateType()),
    ]
)

# A capture as stored in lists: event time and last price.
CAPTURE = T.StructType(
    [T.StructField("ts", T.TimestampType()), T.StructField("price", T.DoubleType())]
)
CAPTURES = T.ArrayType(CAPTURE)
CAPTURE_MAP = T.MapType(T.StringType(), CAPTURES)

# The capture table: one row per tick of an accepted frame.
CAPTURE_TABLE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tick_pos", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Wire forms, read with every number as text so that the decoders can check
# whole numbers and finiteness themselves.
WIRE_CAPTURE = "struct<timeStamp:string,value:string>"
WIRE_WINDOW = (
    "struct<ticker:variant,captureWindow:struct<captures:"
    "array<struct<timeStamp:string,value:string>>>>"
)
WIRE_SNAPSHOT = "struct<capture:map<string,array<struct<timeStamp:string,value:string>>>>"
WIRE_SNAPSHOT_COUNTS = "struct<capture:map<string,array<string>>>"

TABLES = {
    "feed_frames": LOG_SCHEMA,
    "capture_log": LOG_SCHEMA,
    "window_log": LOG_SCHEMA,
    "snapshot_log": BINARY_KEY_LOG_SCHEMA,
    "recordings": RECORDINGS_SCHEMA,
    "sample_specs": SAMPLE_SPECS_SCHEMA,
}
