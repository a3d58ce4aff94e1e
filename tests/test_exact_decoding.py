"""Frames and log records at the edges of their formats.  All values are made up for these tests."""

from pyspark.sql import functions as F

from tickstream.functions import frames as ff
from tickstream.functions.wire import finite_number, split_snapshot_key
from tickstream.operators.frames import capture_columns, classify_frames
from tickstream.plans.flatten import validate_frames
from tickstream.sources.wire import count_snapshot_log, decode_capture_log, decode_snapshot_log, decode_window_log

TICK = '[121,"{}","2","1","0.1","5","6",0,"9","1",0,0]'


def ticks(spark, *values: str) -> list[tuple[str, int]]:
    frames = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, value string")
    found = classify_frames(frames, event_time=F.lit("2026-03-02").cast("timestamp")).orderBy("n")
    return [(row.status, len(row.tick_texts or [])) for row in found.select("status", "tick_texts").collect()]


def test_text_after_the_array_holds_no_ticks(spark):
    frame = f"[1002,null,{TICK.format('1.5')}]"
    assert ticks(spark, frame + " [x]", frame + frame, "[1002,null]" + "x" * 60) == [("ok", 1), ("ok", 1), ("ok", 0)]


def test_many_ticks_and_long_texts_are_decoded(spark):
    many = "[1002,null," + ",".join([TICK.format("1.5")] * 5000) + "]"
    long = "[1002,null," + TICK.format("1.5").replace('"2"', '"' + "7" * 1_000_000 + '"') + "]"
    parsed = long.replace(",null,", ", null,")
    assert [n for _, n in ticks(spark, many, long, parsed)] == [5000, 1, 1]


def test_a_payload_keeps_spaces_before_a_line_separator(spark):
    row = spark.createDataFrame([("[1] \u2028",)], "value string").select(ff.payload(F.col("value"))).first()
    assert row[0] == "[1] \u2028"


def test_only_decimal_text_is_a_number(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5d",), ("0x1p3",), ("1e2",)], "v string")
    assert [r[0] for r in rows.select(finite_number(F.col("v"))).collect()] == [1.5, None, None, 100.0]


def test_bad_snapshot_keys_give_null(spark):
    rows = spark.createDataFrame([(bytearray(b"\xff\xfe" + b"\x00" * 8),), (bytearray(b"ab\x80" + b"\x00" * 7),)], "k binary")
    label, start = split_snapshot_key(F.col("k"))
    assert [tuple(r) for r in rows.select(label, start).collect()] == [(None, 0), ("ab", None)]


def test_window_tickers_are_text(spark):
    """Made-up window records: a number or null is no ticker."""
    values = ['{"ticker":%s,"captureWindow":{"captures":[]}}' % t for t in ('"125"', "125", "null", '"B\\u00e9"')]
    rows = [(0, n, "2026-03-02:1000:00", v, None) for n, v in enumerate(values)]
    decoded = decode_window_log(spark.createDataFrame(rows, "partition int, offset bigint, key string, value string, log_time timestamp"))
    got = {r.offset: (r.ticker, r.reason) for r in decoded.collect()}
    assert got == {0: ("125", None), 1: (None, "no_ticker"), 2: (None, "no_ticker"), 3: ("B\u00e9", None)}


def test_pair_id_beyond_64_bits(spark):
    big = "123456789012345678901234567890"
    parts = spark.createDataFrame([([big, "1.5"],), (["125", "2.5"],)], "_parts array<string>")
    assert [r.ticker for r in parts.select(capture_columns()["ticker"].alias("ticker")).collect()] == [big, "125"]


def test_single_quotes_and_large_channels_are_told_apart(spark):
    # Made-up frames and log records.
    tick = '[121,"1.5","1.6","1.4","0.1","5","6",0,"2.0","1.0",0,0]'
    key = "2026-03-02T10:00:00.000 UTC"
    frames = [f"[1002,null,{tick}]", f"[1002,null,{tick}]".replace('"', "'"), f"[99999999999,null,{tick}]", f'["1002",null,{tick}]']
    rows = spark.createDataFrame([(0, i, key, f) for i, f in enumerate(frames)], "partition int, offset long, key string, value string")
    found = {r.offset: r.status for r in validate_frames(rows).collect()}
    assert found == {0: "ok", 1: "bad_json", 2: "other_channel", 3: "bad_channel"}

    capture = '{"timeStamp": 1772445600000, "value": 1.5}'
    logs = [
        (decode_capture_log, "121", capture),
        (decode_window_log, "2026-03-02:1001:00", '{"ticker": "121", "captureWindow": {"captures": [%s]}}' % capture),
        (decode_snapshot_log, b"2026-03-02:1001:00" + bytes(8), '{"capture": {"121": [%s]}}' % capture),
        (count_snapshot_log, b"2026-03-02:1001:00" + bytes(8), '{"capture": {"121": [%s]}}' % capture),
    ]
    for decode, name, value in logs:
        kind = "binary" if isinstance(name, bytes) else "string"
        log = spark.createDataFrame([(0, 0, name, value), (0, 1, name, value.replace('"', "'"))], f"partition int, offset long, key {kind}, value string")
        assert [r.reason is None for r in decode(log).orderBy("offset").collect()] == [True, False]
