"""Finds stretches of text that repeat the same words over and over, and keeps one round of each.

A run is a stretch of consecutive words that repeats with a smallest period and
can't be made longer.  The last two rounds of a run are a square (twice the same
words) whose two halves go on differently, so their suffixes have exactly one period
in common: they meet at an interval of that depth in the suffix array.  The search
goes through these intervals with arrays alone.  It takes the smaller side of each
boundary, asks whether the suffix one depth further on or back lies on the other
side, and turns the squares found to the left as far as the words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_ROUNDS = 3

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def has_repeat(words: np.ndarray, length: int) -> bool:
    """Whether a stretch of ``length`` words occurs twice; rarely true without one."""
    if len(words) <= length:
        return False
    windows = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        windows = windows * _MULTIPLIER + words[i : i + len(windows)].astype(np.uint64) + np.uint64(1)
    ordered = np.sort(windows)
    return bool((ordered[1:] == ordered[:-1]).any())


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and the words that each suffix shares with the one before it (-1 for the first)."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        step = 1 << (len(ranks) - 1)
        further = np.zeros(n, np.int64)
        further[: n - step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + further, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for k in reversed(range(len(ranks))):
        rank = np.append(ranks[k], -1)
        same = rank[a] == rank[b]
        for places in (a, b, shared):
            places[same] += 1 << k
    return order, ranks[-1], np.concatenate([[-1], shared])


def interval_sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the interval that each boundary divides starts and ends; of equal boundaries, the last one divides first."""
    start, end, open_ = [0] * len(shared), [len(shared)] * len(shared), [0]
    depths = shared.tolist()
    for k in range(1, len(depths)):
        while depths[open_[-1]] >= depths[k]:
            end[open_.pop()] = k
        start[k] = open_[-1]
        open_.append(k)
    return np.array(start), np.array(end)


def branching_squares(words: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and depths of all squares that can't be turned right and may belong to a run of ``rounds``."""
    order, place, shared = suffix_order(words)
    start, end = interval_sides(shared)
    at = np.flatnonzero((shared > 0) & (shared * rounds <= len(words)))
    left, right = at - start[at], end[at] - at
    small_left = left <= right
    size = np.where(small_left, left, right)
    first = np.where(small_left, start[at], at)
    other, other_end = np.where(small_left, at, start[at]), np.where(small_left, end[at], at)

    which = np.repeat(np.arange(len(at)), size)
    suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which]]
    depth = shared[at][which]
    squares = []
    for partner, square in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
        inside = (partner >= 0) & (partner < len(words))
        found = place[np.where(inside, partner, 0)]
        hit = inside & (found >= other[which]) & (found < other_end[which])
        squares.append(np.stack([square[hit], depth[hit]]))
    starts, depths = np.concatenate(squares, axis=1)
    # A further round has to stand before the square.
    before = starts - (rounds - 2) * depths
    fits = before >= 0
    fits[fits] = words[before[fits]] == words[starts[fits]]
    return starts[fits], depths[fits]


def turns_left(words: np.ndarray, start: int, depth: int) -> int:
    """By how many words the square at ``start`` can be turned to the left."""
    turned, block = 0, 32
    while turned < start:
        size = min(block, start - turned)
        stop = start - turned
        differ = np.flatnonzero(words[stop - size : stop] != words[stop - size + depth : stop + depth])
        if len(differ):
            return turned + size - 1 - int(differ[-1])
        turned, block = turned + size, 2 * block
    return turned


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``min_words`` words and ``rounds`` (two or more) periods, in order."""
    # A run agrees with itself one period on, in all but its last round.
    if not has_repeat(words, max(1, min_words - min_words // rounds)):
        return []
    by_end: dict[int, list[tuple[int, int]]] = {}
    starts, depths = branching_squares(words, rounds)
    for at in np.lexsort((starts, depths)):
        start, depth = int(starts[at]), int(depths[at])
        ending_here = by_end.setdefault(start + 2 * depth, [])
        # Several periods of a run that is known already also make squares.
        if not any(depth % period == 0 and first <= start for first, period in ending_here):
            ending_here.append((start - turns_left(words, start, depth), depth))
    runs = ((first, end - first, period) for end, found in by_end.items() for first, period in found)
    return sorted((run for run in runs if run[1] >= max(min_words, rounds * run[2])), key=lambda run: (run[0], run[2]))


def collapsed(text: bytes | None, min_words: int, rounds: int) -> tuple[list[tuple[int, int, int]], bytes]:
    words = (text or b"").split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64), min_words, rounds)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def periodic_runs(text: Column, min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> Column:
    """A struct of the ``runs`` of a text (start, length, period, counted in words) and the text ``collapsed`` to their first rounds.

    Words are divided by spaces, tabs and line ends, and joined by one space in the
    collapsed text.  Null and empty texts have no runs and an empty collapsed text.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [collapsed(value.as_py(), min_words, rounds) for value in texts]
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        runs = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs, _ in found], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([rest for _, rest in found], pa.binary())], ["runs", "collapsed"])

    return of_texts(text.cast("binary"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most rounds (the first of several; null without runs), and digests.

    ``exponent_milli`` is the number of rounds in thousandths.  The digests cover the
    list of runs, one line ``start,length,period`` each, and the collapsed text.
    """
    rows = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    more_rounds = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_rounds(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return rows.select("*", most.alias("most")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
