"""Byte-pair merge tables read from a tokenizer file, and which tokens may stand side by side.

Byte-pair encoding gives a text the one token sequence in which every two
neighbours are *settled*: encoding their joined text gives the same two tokens
back.  That makes the last token of every prefix a function of the last tokens
of shorter prefixes, which both the counting transducer and the trie encoder
build on.
"""

from __future__ import annotations

import json
from functools import lru_cache

NEVER = 1 << 60


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    symbols, spare = [], 0x100
    for byte in range(256):
        symbols.append(chr(byte if byte in plain else spare))
        spare += byte not in plain
    return symbols


class MergeTable:
    """Vocabulary and merges of one tokenizer, as token numbers."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.rank[pair], self.halves[whole], self.made[whole] = rank, pair, rank
        self._settled: dict[tuple[int, int], bool] = {}
        # Tokens that encoding can produce: their own text encodes to them alone.
        self.reachable: dict[str, int] = {}
        sound: set[int] = set(self.ids.values()) - set(self.made)
        for token, pair in self.halves.items():
            if pair[0] in sound and pair[1] in sound and self._apart(*pair, self.made[token]):
                sound.add(token)
        skip = set(self.special)
        self.reachable = {t: n for t, n in self.ids.items() if n in sound and t not in skip}
        self.longest = max(map(len, self.reachable))

    def _apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of rank under ``before`` joins parts of the two tokens.

        Undoes the tokens' merges from the latest back; at each moment only the
        two parts that touch could have merged, and merges go left to right
        among equals.
        """
        while True:
            if self.rank.get((left, right), NEVER) < before:
                return False
            made_left, made_right = self.made.get(left, -1), self.made.get(right, -1)
            if made_left > made_right:
                before, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                before, right = made_right + 1, self.halves[right][0]
            else:
                return True

    def settled(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their texts are joined."""
        known = self._settled.get((left, right))
        if known is None:
            if len(self._settled) > 2_000_000:
                self._settled.clear()
            known = self._settled[left, right] = self._apart(left, right, NEVER)
        return known
