"""Archives of pages, written and read back.  All pages are made up for these tests."""

import base64
import hashlib
import random
import struct

import pytest
import zstandard

from tickstream.llm.archives import DICTIONARY, RECORD, parse_record, read_archives, to_record, unpack_records, write_archives
from tickstream.session import run_folder

COLUMNS = "page_id long, url string, html string, digest string"


def written(spark, rows, least_bytes=0):
    path = run_folder(spark, "archives_test")
    write_archives(spark.createDataFrame(rows, COLUMNS), path, least_bytes=least_bytes)
    return read_archives(spark, path)


def expected(rows, least_bytes):
    found = []
    for key, _, html, _ in rows:
        payload = (html or "").encode()
        same = [k for k, _, h, _ in rows if (h or "") == (html or "") and k is not None]
        original = max(same, default=None) if len(payload) >= least_bytes else key
        refers_to = None if original == key else f"{RECORD}{original}"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        found.append((f"{RECORD}{'' if key is None else key}", len(payload), digest, "revisit" if refers_to else "response", refers_to))
    return sorted(found, key=str)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_pages_come_back_as_they_were(spark, least_bytes):
    draw = random.Random(5)
    texts = ["<p>%s</p>" % " ".join(draw.choices(["a", "é", "\r\n\r\n", "WARC/1.1", "x" * 40], k=draw.randint(0, 80))) for _ in range(40)]
    rows = [(i, f"http://host/{i}", draw.choice(texts), "extra") for i in range(300)]
    rows += [(300, None, None, None), (301, "a\r\nWARC-Type: b", "", None), (None, "", texts[0], None), (302, "u", "long " * 400_000, None), rows[7], (400, "u", "abc", None), (401, "u", "abc", None)]
    found = written(spark, rows, least_bytes).collect()
    assert {r.problem for r in found} == {None}
    assert sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == expected(rows, least_bytes)
    payloads = {f"{RECORD}{i}": (html or "").encode() for i, _, html, _ in rows}
    assert all(bytes(r.payload) == payloads[r.record_id] for r in found if r.record_type == "response")


def test_archives_begin_with_their_dictionary(spark):
    path = run_folder(spark, "archives_test")
    rows = [(i, f"http://host/{i}", f"<html><body class='common'>page {i} of many pages</body></html>" * 20, None) for i in range(500)]
    write_archives(spark.createDataFrame(rows, COLUMNS).coalesce(1), path)
    archives = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    assert archives and all(struct.unpack("<I", a[:4])[0] == DICTIONARY for a in archives)
    plain = zstandard.ZstdDecompressor()
    first = next(unpack_records(archives[0]))[0]
    with pytest.raises(zstandard.ZstdError):
        plain.decompressobj().decompress(archives[0][first:])


def test_no_pages_give_no_records(spark):
    assert written(spark, []).collect() == []


def test_damaged_archives_are_reported(spark):
    record = to_record("1", "http://host/", b"text", hashlib.sha1(b"text").digest(), None, "2026-03-02T00:00:00Z")
    assert parse_record(record)["problem"] is None
    assert parse_record(record.replace(b"WARC/1.1", b"WARC/9.9"))["problem"] == "unknown version"
    assert parse_record(record.replace(b"WARC-Date", b"Date"))["problem"] == "missing field"
    assert parse_record(record.replace(b"text\r\n", b"texts\r\n"))["problem"] == "wrong length"
    assert parse_record(record.replace(b"text\r\n", b"next\r\n"))["problem"] == "wrong digest"
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record)
    assert [x for _, x in unpack_records(frame * 2)] == [record, record]
    assert [x for _, x in unpack_records(frame + frame[:-5])] == [record, None]
    broken = frame[:-1] + bytes([frame[-1] ^ 1])
    assert [x for _, x in unpack_records(broken + frame)] == [None, record]
    assert [x for _, x in unpack_records(b"no archive at all")] == [None]


def test_archives_of_other_writers_are_read(spark):
    # Streamed frames don't tell their size, and a dictionary may be stored unpacked.
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    trained = zstandard.train_dictionary(4096, [record + str(i).encode() * 30 for i in range(2000)], k=64, d=8)
    packer = zstandard.ZstdCompressor(dict_data=trained).compressobj()
    archive = struct.pack("<II", DICTIONARY, len(trained.as_bytes())) + trained.as_bytes() + packer.compress(record) + packer.flush()
    (found,) = [parse_record(x) for _, x in unpack_records(archive)]
    assert (found["record_type"], found["record_id"], found["payload"], found["problem"]) == ("resource", "urn:x:1", b"abc", None)
