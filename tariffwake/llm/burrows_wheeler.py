"""Equal stretches in collections of short strings, by merging Burrows-Wheeler transforms.

Each shard of strings has its suffixes in order, and its transform: the byte that
stands before each suffix.  To merge two shards, only their interleaving has to be found:
which shard the next suffix in the common order comes from.  It starts with one shard
after the other.  Each round reads both transforms in the present order and sorts by
these bytes alone, which puts the suffixes in order by one more byte; the suffixes
themselves are not sorted again.  Neighbours in the merged order that share enough
bytes then make up the intervals of equal stretches.
"""

from __future__ import annotations

import numpy as np


class Shard:
    """The strings of a shard, each behind a terminator, with their suffixes in order.

    Strings must not hold the byte 255, which UTF-8 never does.
    """

    def __init__(self, strings: list[bytes]):
        self.count = len(strings)
        # Bytes are raised by one, so that zero is free for the terminators.
        self.symbols = np.frombuffer(b"".join(string + b"\xff" for string in strings), np.uint8) + np.uint8(1)
        self.ends = np.flatnonzero(self.symbols == 0)
        self.order = self._suffix_order()
        self.transform = self.symbols[self.order - 1]

    def _suffix_order(self) -> np.ndarray:
        """Terminators differ, an earlier string's being smaller; they come first, and nothing behind them counts."""
        n = len(self.symbols)
        if not n:
            return np.zeros(0, np.int64)
        rank = self.symbols.astype(np.int64) + self.count
        rank[self.ends] = np.arange(self.count)
        depth = 1
        while True:
            further = np.zeros(n, np.int64)
            further[: n - depth] = rank[depth:]
            key = rank * (max(n, 256) + self.count + 1) + further
            order = np.argsort(key)
            changes = np.empty(n, bool)
            changes[0] = False
            np.not_equal(key[order[1:]], key[order[:-1]], out=changes[1:])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(changes)
            if rank[order[-1]] == n - 1:
                return order
            depth *= 2


def merged_order(first: Shard, second: Shard, length: int) -> np.ndarray:
    """Suffixes of both shards, in order by their first ``length`` bytes, as places in the symbols of both put end to end."""
    count = first.count + second.count
    terminators = np.arange(count) >= first.count
    source = np.arange(len(first.symbols) + len(second.symbols)) >= len(first.symbols)
    before = np.empty(len(source), np.uint8)
    for _ in range(length):
        before[~source], before[source] = first.transform, second.transform
        refined = source[np.argsort(before, kind="stable")]
        # Terminators stand first in every order.
        refined[:count] = terminators
        if np.array_equal(refined, source):
            break
        source = refined
    places = np.empty(len(source), np.int64)
    places[~source], places[source] = first.order, second.order + len(first.symbols)
    return places


def equal_stretches(first: Shard, second: Shard, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all stretches of ``length`` bytes within the strings, in order, and the number of the interval each is in.

    Stretches of one interval are equal: each shares ``length`` bytes with its neighbour.
    """
    symbols = np.concatenate([first.symbols, second.symbols])
    places = merged_order(first, second, length)
    ends = np.flatnonzero(symbols == 0)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    places = places[room[places] >= length]
    shared = np.ones(max(len(places) - 1, 0), bool)
    words = sliding_words(symbols, min(length, 8))
    for i in {*range(0, length - 7, 8), max(length - 8, 0)}:
        word = words[places + i]
        shared &= word[1:] == word[:-1]
    return places, np.concatenate([[0], np.cumsum(~shared)])[: len(places)]


def sliding_words(symbols: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes (8 at most) from each place on, as one number."""
    words = np.zeros(max(len(symbols) - width + 1, 0), np.uint64)
    for i in range(width):
        words = words << np.uint64(8) | symbols[i : i + len(words)]
    return words
