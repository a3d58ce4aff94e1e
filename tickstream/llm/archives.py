"""Web archives: WARC/1.1 files in which every record is a Zstandard frame of its own.

An archive begins with a skippable frame that holds the dictionary of all its other
frames.  Records can thus be cut apart without unpacking them, and short pages share what
they have in common.  A page whose payload another page also has is stored as a revisit of
that page, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number that begins the skippable frame with an archive's dictionary.
DICTIONARY = 0x184D2A5D
#: A skippable frame without content.  Spark's text writer puts it behind each row, where readers pass over it.
BREAK = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 1 << 15
#: An archive's dictionary is learned from its first records, up to this many bytes.
SAMPLE_BYTES = 1 << 22
#: What stands before a page's key in the id of its record.
RECORD = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK = b"\r\n\r\n"
FOUND = (
    "archive string, position long, record_type string, record_id string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def mark_copies(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``key``, ``payload`` as bytes, its SHA-1 ``digest``, and ``original``: the page that has the payload for it.

    Of pages with equal payloads of at least ``least_bytes`` that with the largest key is
    the original, and it has a null there itself, as all shorter ones do.  Rows that repeat the
    largest key are originals too; a null key counts as the smallest.  Payloads meet by
    digest, and only those that occur twice take part in the join.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.withColumn(payload, content).withColumn("digest", F.unhex(F.sha1(payload)))
    copied = rows.where(F.octet_length(payload) >= least_bytes).groupBy("digest").agg(F.max(key).alias("original"), F.count("*").alias("n"))
    original = F.when(~F.col(key).eqNullSafe(F.col("original")), F.col("original"))
    return rows.join(copied.where("n > 1").drop("n"), "digest", "left").withColumn("original", original)


def to_record(key: str | None, url: str | None, payload: bytes, digest: bytes, original: str | None, date: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the response's header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d" % len(payload) + BLANK
    block = http + payload if original is None else http
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<{RECORD}{quote(key or '')}>"),
        ("WARC-Date", date),
        # No character of an address can end its line.
        ("WARC-Target-URI", url and quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest).decode()}"),
        ("WARC-Profile", original and SAME_PAYLOAD),
        ("WARC-Refers-To", original and f"<{RECORD}{quote(original)}>"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields if value)])
    return head.encode() + BLANK + block + BLANK


def learn_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like the given ones; none if they are too few or too short to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0
) -> None:
    """Write a record for every row of ``pages`` into archives in the new folder ``path``, one archive for each task.

    Null payloads are stored as empty ones, null addresses are left out, and other columns are ignored.
    Pages whose payload of at least ``least_bytes`` another page has become revisits (see
    :func:`mark_copies`).  An empty table gives archives without records.  The files pass through
    Spark's own writer, so they can go to any storage and a lost task leaves nothing behind.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked = mark_copies(pages.select(key, url, payload), key, payload, least_bytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            frames = []
            records = [to_record(*row.values(), date) for row in batch.to_pylist()]
            if compressor is None and records:
                ends, sample = 0, []
                for record in records:
                    ends += len(record)
                    sample += [record] if ends <= SAMPLE_BYTES else []
                learned = learn_dictionary(sample)
                if learned:
                    packed = zstandard.compress(learned.as_bytes())
                    frames.append(struct.pack("<II", DICTIONARY, len(packed)) + packed)
                compressor = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True)
            frames += map(compressor.compress, records) if records else []
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    rows = marked.select(F.col(key).cast("string"), url, payload, "digest", F.col("original").cast("string"))
    frames = rows.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string"))
    frames.write.options(lineSep=BREAK, maxRecordsPerFile=0).text(path)


def frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, by its header and the sizes of its blocks."""
    number, size = struct.unpack("<II", data[start : start + 8])
    if number & ~15 == 0x184D2A50:
        return start + 8 + size
    head = data[start : start + 18]
    at = start + zstandard.frame_header_size(head)
    last = 0
    while not last:
        block = int.from_bytes(data[at : at + 3], "little") if at + 3 <= len(data) else 1
        last, repeated = block & 1, block >> 1 & 3 == 1
        at += 3 + (1 if repeated else block >> 3)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def unpack_records(archive: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Every record with its position, unpacked one by one; None for what can't be unpacked.

    What follows a frame without a readable end can't be found and counts as one damaged record.
    """
    data, start, unpacker = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while start < len(data):
        try:
            end = frame_end(data, start)
            if end > len(data):
                raise zstandard.ZstdError("cut off")
        except (zstandard.ZstdError, struct.error):
            yield start, None
            return
        number = int.from_bytes(data[start : start + 4], "little")
        if start == 0 and number == DICTIONARY:
            stored = data[8:end]
            packed = int.from_bytes(stored[:4], "little") == 0xFD2FB528
            held = zstandard.ZstdDecompressor().decompressobj().decompress(stored) if packed else stored.tobytes()
            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        elif number & ~15 != 0x184D2A50:
            try:
                yield start, unpacker.decompressobj().decompress(data[start:end])
            except zstandard.ZstdError:
                yield start, None
        start = end


def read_fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space continues the one before."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t"):
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_record(record: bytes | None) -> dict:
    """The columns of :func:`read_archives` that a record gives; ``problem`` names the first check that it fails."""
    if record is None:
        return {"problem": "damaged frame"}
    head, _, rest = record.partition(BLANK)
    version, *lines = head.split(b"\r\n")
    fields = read_fields(lines)
    length = fields.get("content-length", "")
    kind, record_id = fields.get("warc-type"), fields.get("warc-record-id")
    found = {"record_type": kind, "record_id": record_id and record_id.strip("<>"), "url": fields.get("warc-target-uri")}
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        return found | {"problem": "unknown version"}
    if not (kind and record_id and fields.get("warc-date") and length.isascii() and length.isdigit()):
        return found | {"problem": "missing field"}
    if len(rest) != int(length) + len(BLANK) or not rest.endswith(BLANK):
        return found | {"problem": "wrong length"}
    payload, size = rest[: -len(BLANK)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(BLANK)
        size = read_fields(http.split(b"\r\n")[1:]).get("content-length")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind == "revisit":
        stated = int(size) if size and size.isascii() and size.isdigit() else None
        refers_to = fields.get("warc-refers-to")
        return found | {"refers_to": refers_to and refers_to.strip("<>"), "payload_bytes": stated, "payload_digest": digest or None}
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    wrong = algorithm.lower() == "sha1" and digest.upper() != own
    return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": own, "problem": "wrong digest" if wrong else None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, one row each, with its archive and ``position`` there.

    ``record_type``, ``record_id``, ``refers_to`` and ``url`` are those of its header;
    ``payload_digest`` is the base32 SHA-1 of the payload.  A revisit has the size and digest that it
    states, no ``payload``.  ``problem`` is null, or names the check that the record fails: damaged frame,
    unknown version, missing field, wrong length or wrong digest.  A task holds one archive and one
    unpacked record at a time.  Without ``payloads`` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, kind) for name, kind in zip(names, kinds, strict=True)])
        for batch in batches:
            for i in range(len(batch)):
                archive, rows, held = batch.column(0)[i].as_py(), [], 0
                for position, record in unpack_records(batch.column(1)[i].as_buffer()):
                    row = parse_record(record) | {"archive": archive, "position": position}
                    rows.append(row if payloads else row | {"payload": None})
                    held += len(record or b"") if payloads else 1000
                    if held > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = [field.split()[0] for field in FOUND.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in FOUND.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, FOUND)
