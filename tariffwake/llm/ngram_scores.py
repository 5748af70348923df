"""Scores documents with a word n-gram model of the whole corpus and stupid backoff.

The score of a word is the relative frequency of the longest n-gram ending in it
that occurs in any other document, times a penalty for each order left out.
Counts leave the scored document out, else rare text would predict itself.

Documents are dealt into blocks. Each block sends its distinct n-grams with their
counts to the count tables, which are partitioned by hash, and gets the totals
back in the same order. A frequent n-gram is thus sent once per block.

Null and empty texts have no words and the score null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 2
BACKOFF = 0.4
BLOCK_CHARS = 12 << 20
PART_CHARS = 32 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: list[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of all texts: the hashes of the n-grams of 1 to ``order`` words that end in it, and its text.

    0 stands for an n-gram that would begin before its text.
    """
    words = [t.split() if t else [] for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    size = int(lengths.sum())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text), np.uint64, size)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = np.zeros((order, size), np.uint64)
    for n in range(order):
        mixed = ((before(grams[n - 1]) if n else np.uint64(0)) ^ hashes) * _MULTIPLIER + np.uint64(n)
        grams[n] = np.where(place >= n, mixed ^ (mixed >> np.uint64(32)), 0)
    return grams, owner


def before(values: np.ndarray) -> np.ndarray:
    """The value of the word before each word; the very first gets its own."""
    return np.concatenate([values[:1], values[:-1]])


def runs(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.r_[True, values[1:] != values[:-1]]


def others_counts(grams: np.ndarray, owner: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs outside its text. ``totals`` follow the sorted distinct hashes."""
    flat = grams.ravel()
    # In a stable order, equal n-grams of one text stand together.
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    new = runs(ordered)
    new_text = new | runs(np.tile(owner, len(grams))[order])
    of_gram = np.cumsum(new) - 1 - (ordered[0] == 0)
    own = np.diff(np.r_[np.flatnonzero(new_text), len(flat)])[np.cumsum(new_text) - 1]
    others = np.empty(len(flat), np.int64)
    others[order] = np.where(ordered > 0, totals[of_gram] - own, 0)
    return others.reshape(grams.shape)


def word_scores(grams: np.ndarray, owner: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The natural logarithm of each word's backoff score. ``totals`` begin with the number of words."""
    rest = np.maximum(totals[0] - np.bincount(owner)[owner], 1)
    others = others_counts(grams, owner, totals[1:])
    # A word that no other document has counts as if it occurred once in them.
    score = np.log(BACKOFF) * len(grams) - np.log(rest)
    for n in range(len(grams)):
        context = np.maximum(before(others[n - 1]), 1) if n else rest
        ratio = np.log(np.maximum(others[n], 1) / context)
        score = np.where(others[n] > 0, ratio + np.log(BACKOFF) * (len(grams) - 1 - n), score)
    return score


def parts_of(grams: np.ndarray, parts: int) -> list[int]:
    """Where each part of the sorted hashes begins, and the end of the last."""
    return np.searchsorted(grams, np.array([(p << 64) // parts for p in range(parts)], np.uint64)).tolist() + [len(grams)]


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (the sum over its words) and ``word_score`` (their mean) per document."""
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, parts = int(chars // BLOCK_CHARS + 1), int(order * chars // PART_CHARS + 1)
    dealt = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def gather(table: pa.Table) -> pa.Table:
        grams, _ = ngrams(table["text"].to_pylist(), order)
        distinct, counts = np.unique(grams[grams > 0], return_counts=True)
        # The number of words travels as the count of an n-gram that sorts before all others.
        distinct, counts = np.r_[np.zeros(1, np.uint64), distinct], np.r_[grams.shape[1], counts]
        ends = parts_of(distinct, parts)
        used = [p for p in range(parts) if ends[p] < ends[p + 1]]
        columns = {
            "block": pa.array([table["block"][0].as_py()] * len(used), pa.int64()),
            "part": pa.array(used, pa.int64()),
            "grams": pa.array([distinct[ends[p] : ends[p + 1]].view(np.int64) for p in used], pa.list_(pa.int64())),
            "counts": pa.array([counts[ends[p] : ends[p + 1]] for p in used], pa.list_(pa.int64())),
        }
        return pa.table(columns)

    def add_up(table: pa.Table) -> pa.Table:
        grams, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("grams", "counts"))
        _, at = np.unique(grams, return_inverse=True)
        totals = np.bincount(at, counts).astype(np.int64)[at]
        lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(g) for g in table["grams"]])].astype(np.int32), pa.array(totals))
        return pa.table({"block": table["block"], "part": table["part"], "totals": lists})

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        grams, owner = ngrams(table["text"].to_pylist(), order)
        n_words = np.bincount(owner, minlength=len(table))
        sums = np.zeros(len(table))
        if len(owner):
            totals = counted.sort_by("part")["totals"].combine_chunks().flatten().to_numpy()
            sums = np.bincount(owner, word_scores(grams, owner, totals), len(table))
        none = n_words == 0
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "log_score": pa.array(sums, mask=none),
                "word_score": pa.array(sums / np.maximum(n_words, 1), mask=none),
            }
        )

    sent = dealt.groupBy("block").applyInArrow(gather, "block bigint, part bigint, grams array<bigint>, counts array<bigint>")
    totals = sent.groupBy("part").applyInArrow(add_up, "block bigint, part bigint, totals array<bigint>")
    result = "doc_id bigint, n_words bigint, log_score double, word_score double"
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, result)
