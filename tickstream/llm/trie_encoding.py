"""Byte-pair encoding of word-level vocabularies by walking a trie of distinct words.

Words that begin alike share the beginning's encoding: in sorted order the words
are the trie's leaves in depth-first order, and the walk keeps one entry for each
symbol on the path from the root, the last token of the text up to there.  That
token and the place where it begins are enough to read off a word's encoding from
its end, and a word only adds entries below the point where it leaves the word
before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC, Lowercase, Sequence

from tickstream.llm.merges import MergeTable, byte_symbols
from tickstream.llm.word_ids import NUMBER, WordIds, keep_contractions

NORMAL = Sequence([NFC(), Lowercase()])


class TrieEncoder(WordIds):
    """Encodes and decodes as lower-casing tokenizer files with word-end tokens define it."""

    def __init__(self, path: str) -> None:
        self.merges = MergeTable(path)
        super().__init__(self.merges.special)
        self.symbols = dict(enumerate(byte_symbols()))
        texts = {number: token for token, number in (self.merges.ids | self.merges.special).items()}
        self.names = pa.array([texts.get(number, "") for number in range(max(texts) + 1)])

    def normal(self, text: str) -> str:
        return text.lower() if text.isascii() else NORMAL.normalize_str(text)

    def begins(self, codes: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Contractions, runs of letters, single digits and runs of other characters are words."""
        begins = edge | (kind == NUMBER)
        begins[1:] |= kind[1:] != kind[:-1]
        keep_contractions(begins, codes, kind, edge)
        return begins

    def encode_new(self, words: list[str]) -> Iterator[bytes]:
        """``words`` must be sorted, so that they come in the order of a depth-first walk."""
        path: list[tuple[int, int]] = []  # the last token and where it begins, for each symbol
        before = ""
        for word in words:
            symbols = word.encode().decode("latin-1").translate(self.symbols)
            # The last symbol carries the word's end, so it is never shared.
            shared = 0
            for a, b in zip(before[:-1], symbols[:-1], strict=False):
                if a != b:
                    break
                shared += 1
            del path[shared:]
            for end in range(shared + 1, len(symbols)):
                path.append(self._last(symbols[:end], "", path))
            path.append(self._last(symbols, self.merges.word_end, path))
            before, ids, at = symbols, [], len(symbols)
            while at:
                token, at = path[at - 1]
                ids.append(token)
            yield pack("<%dI" % len(ids), *reversed(ids))

    def _last(self, text: str, word_end: str, path: list[tuple[int, int]]) -> tuple[int, int]:
        """The only token that can end the text's encoding, given those of its beginnings."""
        tokens, settled = self.merges.reachable, self.merges.settled
        for start in range(len(text) - 1, -1, -1):
            if (token := tokens.get(text[start:] + word_end)) is not None and (not start or settled(path[start - 1][0], token)):
                return token, start
        raise ValueError(f"the vocabulary has no tokens for {text!r}")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' own texts with one space between them."""
        names = self.names.take(ids.flatten())
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names), " ")


@lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    """One encoder per Python worker, shared by its tasks."""
    return TrieEncoder(path)


def _default() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_words(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of whole texts, as an array; null and empty texts give an empty array.

    ``tokenizer`` is the path of a word-level tokenizer file that every executor can read.
    """
    path = tokenizer or _default()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(path).encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))

    return encode(text)


def decode_words(ids: Column, tokenizer: str | None = None) -> Column:
    """The text that token ids stand for, in the vocabulary's own spelling; null reads as no ids."""
    path = tokenizer or _default()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return encoder(path).decode(rows)

    return decode(ids)
