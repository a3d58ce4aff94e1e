"""Token counts of whole texts by a compiled finite-state transducer.

The tokenizer (split pattern and byte-pair merges together) is compiled into one
deterministic transducer over bytes.  A transition carries the number of tokens
that its byte adds to the count of the text so far; the number is negative where
a byte joins tokens.  States and transitions are compiled when a text first
needs them, so a table holds what the corpus uses.

Texts are cut into chunks that all advance together.  A chunk's map takes each state
in which it may be entered to the state in which it is left and the tokens added
between.  A map holds the states that its neighbour can leave, one or two in most texts,
which forget their state within a word.  The maps of a text then compose in a parallel
prefix scan, which doubles the stretch that every map covers at each step.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.llm.batches import flat_bytes
from tickstream.llm.merges import MergeTable, byte_symbols
from tickstream.llm.word_ids import kinds

CHUNK, HEAD = 1024, 48
STATE_LIMIT = 120_000
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
NOTHING_OPEN = ("start",)
#: A state and its change of the count share one number; counts move by less than half of this.
CHANGE = 1 << 10
#: A piece of text and the state in which it is entered share one number, too.
PIECE = 1 << 32


def kind(char: str) -> str:
    """The split pattern's class of a character: space, letter, number or other."""
    return "SLNO"[kinds()[ord(char)]]


class CountingTransducer:
    """Counts tokens as byte-level tokenizer files with the common contraction pattern define them."""

    def __init__(self, path: str) -> None:
        self.merges = MergeTable(path)
        self.symbols = byte_symbols()
        self.longer: dict[str, list[int]] = {}
        for token, number in self.merges.reachable.items():
            for i in range(len(token)):
                self.longer.setdefault(token[:i], []).append(number)
        self.roles: dict[tuple[str, int | None], int | None] = {}
        self.same_role: dict[tuple[str, tuple[bool, ...]], int | None] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states but the first, in which nothing has been read."""
        self.states: list[tuple] = [(NOTHING_OPEN, b"")]
        self.numbers = {self.states[0]: 0}
        self.table = np.full((4096, 256), -1, dtype=np.int32)

    # One word, byte by byte.  A word's state lists the places where a later token could still
    # begin: (what has been read since, the last token before, the count there against now).

    def extend(self, places: tuple, char: str) -> tuple[tuple, int]:
        added = 0
        for byte in char.encode():
            places, more = self._extend(places, self.symbols[byte])
            added += more
        return places, added

    def _extend(self, places: tuple, symbol: str) -> tuple[tuple, int]:
        merges = self.merges
        for read, last, count in places:
            token = merges.reachable.get(read + symbol)
            if token is not None and (last is None or merges.settled(last, token)):
                break
        more = count + 1
        after = [("", token, 0)]
        for read, last, count in places:
            role = self._role(read + symbol, last)
            if role != -1:
                after.append((read + symbol, role, count - more))
        return tuple(after), more

    def _role(self, read: str, last: int | None) -> int | None:
        """A token that acts like ``last`` before every token that begins with ``read``; -1: none can follow."""
        following = self.longer.get(read)
        if following is None:
            return -1
        if len(following) > 128:
            return last
        if (read, last) not in self.roles:
            allowed = tuple(last is None or self.merges.settled(last, token) for token in following)
            self.roles[read, last] = self.same_role.setdefault((read, allowed), last) if any(allowed) else -1
        return self.roles[read, last]

    def spell(self, text: str) -> tuple[tuple, int]:
        return self.extend((("", None, 0),), text)

    # The split pattern, character by character.

    def read(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The state after one more character, and the tokens that it adds."""
        mode, new = state[0], kind(char)
        if mode == "S":
            _, places, shorter, last = state
            if new == "S":
                places, more = self.extend(places, char)
                return ("S", places, -more, char), more
            # The last character of the spaces leaves them: a blank joins what follows.
            if last == " ":
                places, count = self.spell(" " + char)
                return (new, places), shorter + count
            after, more = self.read(NOTHING_OPEN, char)
            return after, shorter + self.spell(last)[1] + more
        if mode == "quote":
            opened = state[2] + char
            if opened in CONTRACTIONS:
                apart = 1 + (self.spell(opened[1:-1])[1] if len(opened) > 2 else 0)
                return NOTHING_OPEN, self.spell(opened)[1] - apart
            if len(opened) == 2 and any(c.startswith(opened) for c in CONTRACTIONS):
                places, more = self.spell(char)
                return ("quote", places, opened), more
            mode = "L" if len(opened) > 2 else "O"
        if mode == new:
            places, more = self.extend(state[1], char)
            return (new, places), more
        places, more = self.spell(char)
        if new == "S":
            return ("S", places, -more, char), more
        return (("quote", places, char) if char == "'" else (new, places)), more

    def compile(self, state: int, byte: int) -> None:
        """Add the transition for one byte; only a character's last byte changes the count."""
        before, part = self.states[state]
        part += bytes([byte])
        size = 1 if part[0] < 0x80 else 2 if part[0] < 0xE0 else 3 if part[0] < 0xF0 else 4
        after, more = ((before, part), 0) if len(part) < size else self._whole(before, part.decode())
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, byte] = number * CHANGE + more + CHANGE // 2

    def _whole(self, before: tuple, char: str) -> tuple[tuple, int]:
        after, more = self.read(before, char)
        return (after, b""), more

    def advance(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks side by side; ``sizes`` must not rise.  Returns the last states and the tokens added."""
        states, counts = states.astype(np.int64), np.zeros(len(at), dtype=np.int64)
        steps = int(sizes[0]) if len(sizes) else 0
        running = np.searchsorted(-sizes, -np.arange(steps), side="left")
        for step, n in enumerate(running):
            now, bytes_ = states[:n], data[at[:n] + step]
            found = self.table[now, bytes_]
            if found.min() < 0:
                for pair in np.unique(now[found < 0] * 256 + bytes_[found < 0]):
                    self.compile(int(pair) >> 8, int(pair) & 255)
                found = self.table[now, bytes_]
            states[:n] = found // CHANGE
            counts[:n] += found % CHANGE - CHANGE // 2
        return states, counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a special token's text counts as that one token."""
        if len(self.states) > STATE_LIMIT:
            self.restart()
        data, offsets = flat_bytes(texts)
        total = np.zeros(len(offsets) - 1, dtype=np.int64)
        starts, ends = offsets[:-1], offsets[1:]
        owner = np.arange(len(total))
        if special := [s for s in self.merges.special if s.encode() in memoryview(data).tobytes()]:
            starts, ends, owner = self._around(data, offsets, special, total)
        # Chunks of one text follow each other; ``first`` marks those that begin a text.
        pieces = -(-(ends - starts) // CHUNK)
        of = np.repeat(np.arange(len(starts)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at, first = starts[of] + nth * CHUNK, nth == 0
        for _ in range(3):  # begin with a whole character
            at += (at < ends[of]) & ((data[np.minimum(at, len(data) - 1)] & 0xC0) == 0x80)
        last = np.append(first, True)[1:]
        sizes = np.where(last, ends[of], np.append(at, 0)[1:]) - at
        np.add.at(total, owner[of[first]], self.scan(data, at, sizes, last)[first])
        return total

    def scan(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Tokens from each chunk to the end of its text, if a word begins at the chunk; ``last`` marks texts' last chunks."""
        # A chunk's first bytes are a piece of their own: most entry states leave them in the same state.
        at = np.column_stack([at, at + HEAD]).ravel()
        sizes = np.column_stack([np.minimum(sizes, HEAD), np.maximum(sizes - HEAD, 0)]).ravel()
        last = np.column_stack([np.zeros_like(last), last]).ravel()
        begin, end = np.arange(0, len(at), 2) * PIECE, len(at) * PIECE
        entries, leaves, added = np.array([end]), np.array([end]), np.zeros(1, dtype=np.int64)
        new = begin
        while len(new):
            new = new[np.argsort(-sizes[new // PIECE], kind="stable")]
            piece = new // PIECE
            states, more = self.advance(data, at[piece], sizes[piece], new % PIECE)
            left = np.where(last[piece], end, (piece + 1) * PIECE + states)
            entries, leaves, added = np.append(entries, new), np.append(leaves, left), np.append(added, more)
            new = np.setdiff1d(left, entries)
        order = np.argsort(entries)
        entries, added = entries[order], added[order]
        then = np.searchsorted(entries, leaves[order])
        while (then < len(entries) - 1).any():
            added, then = added + added[then], then[then]
        return added[np.searchsorted(entries, begin)]

    def _around(self, data: np.ndarray, offsets: np.ndarray, special: list[str], total: np.ndarray) -> tuple:
        """The stretches between special tokens, which are counted here, and the text of each stretch."""
        pattern = regex.compile(b"|".join(regex.escape(s.encode()) for s in special))
        stretches = []
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            for found in pattern.finditer(data[start:end].tobytes()):
                stretches.append((start, offsets[i] + found.start(), i))
                start = offsets[i] + found.end()
                total[i] += 1
            stretches.append((start, end, i))
        return tuple(np.array(stretches, dtype=np.int64).T)


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """One transducer per Python worker, shared by its tasks."""
    return CountingTransducer(path)


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of a text column's whole texts, without added special tokens.

    Null and empty texts have 0 tokens.  ``tokenizer`` is the path of a byte-level
    tokenizer file that every executor can read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(transducer(path).count(texts))

    return count(text)
