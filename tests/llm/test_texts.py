"""Operators on single texts against the tokenizer libraries and plain-Python versions, on made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickstream.llm.context_tree import distinct_strings, group_of, log10_of, score_forms, shared_nodes
from tickstream.llm.packing import encode, power_of_two_lengths
from tickstream.llm.prefix_hashes import PrefixHashes, fingerprint_of
from tickstream.llm.quality import features_of, fit_preferences
from tickstream.llm.simhash import fingerprint
from tickstream.llm.suffix_groups import internal_nodes, prefix_ends
from tickstream.llm.token_counts import transducer
from tickstream.llm.trie_encoding import encoder

PIECES = ["'s", "'re", "'", "the", "then", " ", "  ", "\n", "é", "日本", "7", "42", "!", "==", "　", "<|endoftext|>", "A", "Σ"]


#: Letters and a number that Unicode has assigned only lately, or not yet.
NEW = ["\u0558", "\u0c5c", "\ua7cb", "\U00010d55", "\U00011de0"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    mixed = ["".join(draw.choices(PIECES, k=draw.randint(1, 900))) for _ in range(60)]
    return [None, "", " ", "\n\n", "a" * 6000, " " * 3000 + "x", "''s it's 'll 'lx", *mixed, mixed[0], *[f"a{c}b 1{c}2 {c}" for c in NEW]]


def library(name: str, texts: list[str | None]) -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer, [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_counts_are_the_librarys(texts):
    _, expected = library("byte_bpe_50k.json", texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert transducer(path).count(pa.array(texts)).tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("char", ["é", "日", "😀"])
def test_counts_of_texts_that_end_in_a_character_across_chunks(char):
    for size in range(1019, 1026):
        _, expected = library("byte_bpe_50k.json", ["a" * size + char])
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        assert transducer(path).count(pa.array(["a" * size + char])).tolist() == [len(expected[0])]


def test_counts_of_long_texts_without_word_breaks():
    draw = random.Random(5)
    long = ["a" * 50_000, "ab" * 20_000 + " ", " " * 40_000, "abc" * 15_000, "".join(draw.choices("ACGT", k=40_000))]
    _, expected = library("byte_bpe_50k.json", long)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert transducer(path).count(pa.array(long)).tolist() == [len(ids) for ids in expected]


def test_packed_ids_are_the_librarys(texts):
    _, expected = library("byte_bpe_50k.json", texts)
    ids, sizes = encode(pa.array(texts), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
    assert ids.tolist() == [n for row in expected for n in [*row, 1]]
    assert sizes.tolist() == [len(row) + 1 for row in expected]


def test_trie_encodes_and_decodes_as_the_library(texts):
    tokenizer, expected = library("word_bpe_49k.json", texts)
    trie = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, offsets = trie.encode(pa.array(texts))
    rows = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
    assert rows.to_pylist() == expected
    assert trie.decode(rows).to_pylist() == [tokenizer.decode(row, skip_special_tokens=False) for row in expected]


@pytest.mark.parametrize("size", [1, 2, 2047, 2048, 2049, 10_000])
def test_pieces_are_powers_of_two_that_add_up(size):
    pieces = power_of_two_lengths(size, 2048)
    assert sum(pieces) == size and all(n & (n - 1) == 0 and n <= 2048 for n in pieces)


def test_common_extension_is_the_longest():
    a, b = "xyxxyabcabcabd", "zabcabcabcabd"
    for i in range(len(a)):
        for j in range(len(b)):
            expected = len(os.path.commonprefix([a[i:], b[j:]]))
            assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == expected


def test_fingerprints_are_equal_only_for_equal_texts(texts):
    prints = {}
    for text in texts:
        prints.setdefault(fingerprint_of(text or ""), set()).add(text or "")
    assert all(len(same) == 1 for same in prints.values())


def test_simhash_is_the_majority_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    def plain(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in ["", " \t", "One", "one two", "One two THREE", "a b c d e f g a b c", "é É b c"]:
        assert fingerprint(text.encode(), 3, 42) % 2**64 == plain(text)


def test_context_tree_gives_probabilities_and_prefers_what_it_learned():
    forms, learned = b"the cat sat on the mat\n" * 20 + b"on the cat\n", np.arange(21) < 20
    short, counts = distinct_strings([forms], learned, 2)
    shared = shared_nodes(short, counts)
    codes, counts = distinct_strings([forms], learned, 3)
    every = np.union1d(codes, codes[5] >> np.uint64(8) << np.uint64(8) | np.arange(256, dtype=np.uint64))
    times = np.zeros(len(every))
    times[np.searchsorted(every, codes)] = counts
    scores = log10_of(every, times, shared, 3)
    same = every >> np.uint64(8) == codes[5] >> np.uint64(8)
    assert abs((10 ** scores[same]).sum() - 1) < 1e-6
    assert scores[times > 0].mean() > scores[same].mean() + 1


def test_context_tree_scores_alike_in_any_groups():
    forms, learned = [b"the cat sat\n\n", b"on the mat\nthe hat\n"], np.array([True, True, False, True])
    shared = shared_nodes(*distinct_strings(forms, learned, 2))
    codes, counts = distinct_strings(forms, learned, 4)
    results = []
    for groups in (1, 5):
        group = group_of(codes, 4, groups)
        parts = [(g, log10_of(codes[group == g], counts[group == g], shared, 4)) for g in np.unique(group)]
        found = [{"group": g, "scores": scores.astype(np.float32).tobytes()} for g, scores in parts]
        results.append(score_forms(forms, found, 4, groups))
    assert np.allclose(*results) and len(results[0]) == 4 and (results[0] < 0).all()


def test_quality_tells_prose_from_junk_on_rows_not_learned():
    draw = random.Random(2)
    words = ["stone", "river", "the", "of", "was", "green", "over", "a", "hill", "and"]
    prose = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(200)]
    junk = [" ".join(w.upper() + "!!" for w in draw.choices(words, k=60)) for _ in range(100)]
    rows = np.array([features_of(t.encode()) for t in prose + junk])
    good = np.arange(300) < 200
    model = fit_preferences(rows[::2], good[::2])
    strength = np.hstack([rows, np.sqrt(rows)]) @ np.array(model.weights)
    assert ((strength >= model.cut) == good)[1::2].mean() > 0.97
    assert features_of(b"") == [0.0] * 10


@pytest.mark.parametrize("depth", [1, 3, 6, 13])
def test_suffixes_share_a_node_where_their_first_words_are_equal(depth):
    draw = np.random.default_rng(depth)
    words = np.concatenate([draw.integers(0, 3, 300), np.zeros(60, int), np.arange(50), np.arange(50)]).astype(np.uint64)
    ends = np.repeat([100, 250, 360, 405, len(words)], np.diff([0, 100, 250, 360, 405, len(words)]))
    nodes = internal_nodes(words, ends, depth)
    paths = [tuple(words[i : i + depth]) if i + depth <= ends[i] else (i, "short") for i in range(len(words))]
    for i, path in enumerate(paths):
        same = [j for j, other in enumerate(paths) if other == path]
        assert (nodes[i] == -1) == (len(same) == 1)
        assert nodes[i] == -1 or np.flatnonzero(nodes == nodes[i]).tolist() == same


def test_equal_windows_end_their_prefix_alike():
    draw = np.random.default_rng(7)
    window = draw.integers(0, 1 << 63, 13, dtype=np.uint64)
    other = draw.integers(0, 1 << 63, (2, 40), dtype=np.uint64)
    for frequent in (window[:0], window[:5], window):
        ends = [prefix_ends(np.concatenate([around[:20], window, around[20:]]), 13, frequent)[20] for around in other]
        assert ends[0] == ends[1]
