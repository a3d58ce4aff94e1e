"""The jobs' own columns against plain-Python versions, over small tables made up for these tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tickstream.llm import queries


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(6)
    words = ["one", "Two", "three's", "é", "日本", "x\ty", "42", "\n\n"]
    made = {i: " ".join(draw.choices(words, k=draw.randint(1, 900))) for i in range(30)}
    return made | {30: None, 31: "", 32: made[3], 33: made[4] + " end", 34: "ab" * 4000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "here") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{path}/documents.parquet")
    return path


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(spark, folder, texts):
    library = tokenizer("byte_bpe_50k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.count_tokens_job(spark, folder).collect()}
    counts = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert found == {i: (len((t or "").encode()), counts[i], counts[i] > 1024) for i, t in texts.items()}
    assert len(set(n > 1024 for n in counts.values())) == 2


def test_word_ids_and_decoded_texts(spark, folder, texts):
    library = tokenizer("word_bpe_49k.json")
    expected = {}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    found = queries.encode_words_job(spark, folder).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected


def test_packed_pieces(spark, folder, texts):
    library = tokenizer("byte_bpe_50k.json")
    pieces = queries.pack_sequences_job(spark, folder).orderBy("doc_id", "start").collect()
    read, filled = dict.fromkeys(texts, 0), {}
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4") for i, t in texts.items()}
    for p in pieces:
        assert p.start == read[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        read[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert read == {i: len(row) for i, row in ids.items()}
    for parts in filled.values():
        parts.sort()
        ends = np.cumsum([length for _, length in parts])
        assert [at for at, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_edited_texts_and_their_fingerprints(spark, folder, texts):
    found = {r.doc_id: r for r in queries.fingerprint_edits_job(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, then, row = texts[i] or "", texts[after] or "", found[i]
        third = len(text) // 3
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(text[: len(text) - third] + then[:third]))
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert found[3].fingerprint == found[32].fingerprint != found[4].fingerprint
    assert found[30].fingerprint == found[31].fingerprint


def test_fingerprint_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups_job(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


@pytest.mark.parametrize(
    "job",
    [
        queries.count_tokens_job, queries.encode_words_job, queries.pack_sequences_job, queries.fingerprint_edits_job,
        queries.simhash_groups_job, queries.remove_repeats_job, queries.scan_licences_job,
    ],
)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []
