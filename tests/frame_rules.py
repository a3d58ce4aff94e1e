"""A plain-Python statement of the frame rules, row by row, used to check the
Spark jobs on small tables."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

KEY_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3,6} UTC")
KEY_RE_MS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC")
DECIMAL_RE = re.compile(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$")
CHANNEL_RE = re.compile(r"^\[(-?[0-9]+)[,\]]")
EPOCH = datetime(1970, 1, 1)


def key_time(key, precision="fraction"):
    if key is None:
        return None
    m = (KEY_RE if precision == "fraction" else KEY_RE_MS).search(key)
    if not m:
        return None
    text = m.group(0)
    date, rest = text[:10], text[11:-4]
    hms, frac = rest.split(".")
    try:
        base = datetime.strptime(date + " " + hms, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if precision == "second":
        return base
    return base + timedelta(microseconds=int(frac.ljust(6, "0")))


def payload(value):
    i = value.find("[")
    if i < 0:
        return None
    return re.sub(r"[\x00-\x20]+$", "", value[i:])


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def is_decimal(text):
    if not isinstance(text, str) or not DECIMAL_RE.match(text):
        return False
    try:
        return math.isfinite(float(text))
    except ValueError:
        return False


def parse_array(text):
    try:
        arr, _ = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))).raw_decode(text)
    except (ValueError, RecursionError):
        return None
    return arr if isinstance(arr, list) else None


def classify(key, value, ts="from_key"):
    """Status of one frame and its ticks (list of lists) when accepted."""
    if value is None:
        return "null_value", None
    if "[1010]" in value or value == "[1002,1]":
        return "control", None
    if len(value) <= 50:
        return "short", None
    p = payload(value)
    if p is None:
        return "no_array", None
    m = CHANNEL_RE.match(p)
    if not m or not (-(2**31) <= int(m.group(1)) < 2**31):
        return "bad_channel", None
    if int(m.group(1)) != 1002:
        return "other_channel", None
    if len(p) <= 50:
        return "short_payload", None
    arr = parse_array(p)
    if arr is None:
        return "bad_json", None
    if len(arr) < 2 or arr[1] is not None:
        return "second_not_null", None
    ticks = arr[2:]
    if any(not (isinstance(t, list) and len(t) == 12) for t in ticks):
        return "tick_length", None
    for t in ticks:
        for i, x in enumerate(t):
            if i in (0, 7, 10, 11):
                if not is_int(x):
                    return "tick_type", None
            elif not isinstance(x, str):
                return "tick_type", None
    if any(not is_decimal(t[1]) for t in ticks):
        return "bad_price", None
    t = key_time(key) if ts == "from_key" else ts
    if t is None:
        return "no_event_time", None
    return "ok", ticks


def records(pdf):
    """One row per (partition, offset)."""
    return pdf.drop_duplicates(subset=["partition", "offset"])


def expected_captures(pdf):
    out = set()
    for r in records(pdf).itertuples(index=False):
        status, ticks = classify(r.key, r.value)
        if status != "ok":
            continue
        ts = key_time(r.key)
        for pos, t in enumerate(ticks):
            out.add((r.partition, r.offset, pos, str(t[0]), ts, float(t[1])))
    return out


def expected_statuses(pdf):
    out = {}
    for r in records(pdf).itertuples(index=False):
        out[(r.partition, r.offset)] = classify(r.key, r.value)[0]
    return out


def frame_elements(value):
    """(channel, ticks) as decode_frames reads them, or None without a channel."""
    if value is None:
        return None
    p = payload(value)
    if p is None:
        return None
    m = CHANNEL_RE.match(p)
    if not m or not (-(2**31) <= int(m.group(1)) < 2**31):
        return None
    ch = int(m.group(1))
    ticks = []
    if ch == 1002 and len(p) > 50:
        arr = parse_array(p)
        if arr is not None and len(arr) >= 2 and arr[1] is None:
            ticks = arr[2:]
    return ch, ticks


def tick_decodes(t):
    if not (isinstance(t, list) and len(t) == 12):
        return False
    return all(is_int(x) if i in (0, 7, 10, 11) else isinstance(x, str) for i, x in enumerate(t))


def expected_decoded_ticks(pdf):
    """decode_ticks rows: (partition, offset, tick_pos, pair_id, last_price, is_frozen)."""
    out = set()
    for r in records(pdf).itertuples(index=False):
        fe = frame_elements(r.value)
        if fe is None or fe[0] != 1002:
            continue
        for pos, t in enumerate(fe[1]):
            if tick_decodes(t):
                price = float(t[1]) if is_decimal(t[1]) else None
                out.add((r.partition, r.offset, pos, t[0], price, t[7] > 0))
    return out


def expected_minute_lists(pdf):
    from collections import defaultdict

    groups = defaultdict(list)
    for r in records(pdf).itertuples(index=False):
        status, ticks = classify(r.key, r.value)
        if status != "ok":
            continue
        ts = key_time(r.key)
        start = ts.replace(second=0, microsecond=0)
        for pos, t in enumerate(ticks):
            groups[(str(t[0]), start)].append(((r.partition, r.offset, pos), float(t[1])))
    return {k: [p for _, p in sorted(v)] for k, v in groups.items()}


def expected_whole_second_captures(pdf):
    """Captures under whole-second key times with the partition-time fallback."""
    out = set()
    recs = records(pdf).sort_values(["partition", "offset"])
    best = {}
    for r in recs.itertuples(index=False):
        own = key_time(r.key, "second")
        prior = best.get(r.partition)
        ts = own if own is not None else prior
        if own is not None and (prior is None or own > prior):
            best[r.partition] = own
        if ts is None:
            continue
        status, ticks = classify(r.key, r.value, ts=ts)
        if status != "ok":
            continue
        for pos, t in enumerate(ticks):
            out.add((r.partition, r.offset, pos, str(t[0]), ts, float(t[1])))
    return out


def split_lines(body):
    if body == "":
        return []
    lines = re.split(r"\r\n|\r|\n", body)
    if body.endswith(("\r", "\n")):
        lines = lines[:-1]
    return lines
