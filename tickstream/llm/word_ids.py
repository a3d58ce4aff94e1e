"""Token ids of whole texts, looked up word by word.

Tokenizer files split a text into words first and encode each word on its own, so a
text's ids are its words' ids in a row.  A worker keeps the ids of words it has met;
subclasses say where words begin and how new ones are encoded.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

#: Characters of words, with their ids, that a worker keeps at most.
KEPT_CHARACTERS = 4_000_000
SPACE, LETTER, NUMBER, OTHER = range(4)
QUOTE = 0x27
#: From here on, code points are marks, for private use or unassigned.
LETTERS_END = 0x40000


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The split patterns' class of every code point: white space, letter, number or other.

    The tokenizers library is asked, as its patterns may know fewer characters than others do.
    """
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(LETTERS_END))
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            table[start:end] = kind
    return table


def keep_contractions(begins: np.ndarray, codes: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> None:
    """Make the English contractions 's 't 'm 'd 're 've 'll words of their own where a word begins with a quote.

    ``begins`` is changed in place; it, ``kind`` and ``edge`` (a text begins) have three entries more than there are characters.
    """
    at = np.flatnonzero(begins[:-3] & (codes[:-3] == QUOTE))
    at = at[(kind[at + 1] == LETTER) & ~edge[at + 1]]
    one, two = codes[at + 1], np.where(edge[at + 2], 0, codes[at + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    begins[at[short | long] + 1] = False
    after = np.concatenate([at[short] + 2, at[long] + 3])
    begins[after] |= kind[after] == LETTER


class WordIds:
    """Encodes texts by their words; ``special`` maps texts that are one token wherever they stand."""

    def __init__(self, special: dict[str, int]) -> None:
        self.special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        self.known: dict[str, bytes] = dict(self.special)
        self.kept = 0

    def normal(self, text: str) -> str:
        """The form of a text in which words are looked for."""
        return text

    def begins(self, codes: np.ndarray, kind: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Where words and the gaps between them begin; the arrays end with three more entries."""
        raise NotImplementedError

    def encode_new(self, words: list[str]) -> Iterable[bytes]:
        """The ids of each of the sorted words, as little-endian 32-bit numbers."""
        raise NotImplementedError

    def words(self, parts: list[str], special: list[int]) -> tuple[list[str], np.ndarray]:
        """All parts' words, and how many begin before each part and in all; ``special`` parts are one word."""
        text = "".join(parts)
        sizes = np.cumsum([0, *map(len, parts)])
        codes = np.frombuffer((text + "\0\0\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kind, edge = kinds()[codes], np.zeros(len(codes), dtype=bool)
        edge[sizes] = True
        begins = self.begins(codes, kind, edge) | edge
        for i in special:
            begins[sizes[i] + 1 : sizes[i + 1]] = False
        begins[len(text) :] = False
        at = np.flatnonzero(begins)
        ends = np.append(at[1:], len(text))
        solid = kind[at] != SPACE
        at, ends = at[solid], ends[solid]
        return [text[a:b] for a, b in zip(at.tolist(), ends.tolist(), strict=True)], np.searchsorted(at, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and the n + 1 offsets between them; null reads as empty."""
        if self.kept > KEPT_CHARACTERS:
            self.known, self.kept = dict(self.special), 0
        parts, special, first = [], [], [0]
        for text in texts.to_pylist():
            text = text or ""
            if any(s in text for s in self.special):
                for part in self.cut(text):
                    if part in self.special:
                        special.append(len(parts))
                    parts.append(part if part in self.special else self.normal(part))
            else:
                parts.append(self.normal(text))
            first.append(len(parts))
        words, counts = self.words(parts, special)
        found = [*map(self.known.get, words)]
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = sorted({words[i] for i in missing})
        self.known |= zip(new, self.encode_new(new), strict=True)
        self.kept += sum(map(len, new))
        for i in missing:
            found[i] = self.known[words[i]]
        bounds = counts[first].tolist()
        rows = [b"".join(found[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return np.frombuffer(b"".join(rows), dtype=np.uint32), offsets
