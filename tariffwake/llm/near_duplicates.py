"""Joins documents whose word n-grams overlap, and groups near duplicates.

Texts with the same set of five-word shingles form a class and are compared
once. MinHash signatures in bands propose classes that may be similar: all that
share a band's hash are tied to the lowest of them, so a bucket gives as many
rows as it has members. Whole proposed groups are then compared on their full
shingle sets, pair by pair but in tiles of a few hundred classes, from which
only a count and a group per class come out.

A text of under five words has one shingle, all its words. Null and empty texts
have none and are similar to nothing, not even to each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.columns import document_key
from tariffwake.llm.components import connected
from tariffwake.llm.storage import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 6
RECALL = 0.999
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**BAND_ROWS))
TILE = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None) -> np.ndarray:
    """The distinct hashes of a text's shingles, sorted."""
    words = text.split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i : i + len(total)]) * _MULTIPLIER
        total ^= total >> np.uint64(29)
    return np.unique(total)


def band_hashes(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One value per band: the hash of its ``BAND_ROWS`` minima."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 512):
        np.minimum(least, (hashes[start : start + 512, None] * factors).min(axis=0), out=least)
    bands = np.zeros(BANDS, np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        bands = (bands ^ row) * _MULTIPLIER
        bands ^= bands >> np.uint64(32)
    return bands.view(np.int64)


def signature(text: Column) -> Column:
    """``class``, a digest of the shingle set, and ``bands``; both null for texts without words."""

    @F.arrow_udf("struct<class: binary, bands: array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        factors = np.random.default_rng(1).integers(0, 1 << 63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        sets = [shingles(t) for t in texts.to_pylist()]
        classes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands = [band_hashes(s, factors) if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["class", "bands"])

    return sign(text.cast("binary"))


def links(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare each text flagged ``first`` with each flagged ``second``: links per text, and the lowest text of its group."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets], float)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, n = np.unique(values, return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, (start, start + 8192))
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-6
    linked &= (first[:, None] & second) | (second[:, None] & first)
    np.fill_diagonal(linked, False)
    group = np.arange(len(sets))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(sets)).min(axis=1))
        lower = lower[lower]
        if (lower == group).all():
            return linked.sum(axis=1), group
        group = lower


def compared(members: DataFrame) -> DataFrame:
    """Compare all classes of each proposed group (``root``, ``class``, ``text``).

    Gives ``class``, ``n_links`` and ``lowest``, a class of the same group, once per tile pair the class is in.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    rows = members.join(sizes, "root").withColumn("tile", F.pmod(F.xxhash64("class"), "tiles"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    rows = rows.select("root", "class", "text", "tile", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("class")
        tile, a, b = (np.asarray(table[c]) for c in ("tile", "a", "b"))
        # Pairs within a tile belong to that tile's own task.
        n, group = links(table["text"].to_pylist(), tile == a, tile == b)
        classes = table["class"].combine_chunks()
        yield pa.RecordBatch.from_arrays([classes, pa.array(n, pa.int64()), classes.take(pa.array(group))], ["class", "n_links", "lowest"])

    return rows.groupBy("root", "a", "b").applyInArrow(compare, "class binary, n_links bigint, lowest binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``key``, ``group``, ``n_links`` and ``first``.

    ``group`` is a digest that all near duplicates share, directly or through others; null for texts without words.
    ``n_links`` counts the other classes, that is different shingle sets, at ``SIMILARITY`` or more.
    ``first`` is the lowest key of the group.
    """
    key = document_key(F.col("doc_id"), F.col("text"))
    members = saved(docs.select(key.alias("key"), signature(F.col("text")).alias("s")).select("key", "s.class", "s.bands"), "signatures")
    classes = members.filter("class is not null").groupBy("class").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    banded = classes.select("class", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("class").alias("lowest"), F.count("*").alias("n")).filter("n > 1")
    proposed = connected(banded.join(buckets, ["band", "value"]).select(F.col("class").alias("a"), F.col("lowest").alias("b")))
    proposed = proposed.union(proposed.select("root", "root").distinct()).toDF("class", "root")
    texts = docs.select(key.alias("key"), F.col("text").cast("binary").alias("text"))
    wanted = proposed.join(classes.select("class", "key"), "class")
    found = saved(compared(texts.join(wanted, "key").dropDuplicates(["class"]).select("root", "class", "text")), "links")
    counts = found.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    groups = connected(found.select(F.col("class").alias("a"), F.col("lowest").alias("b"))).toDF("class", "root")
    rows = members.select("key", "class").join(groups, "class", "left").join(counts, "class", "left")
    rows = rows.select("key", F.coalesce("root", "class").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return rows.join(rows.groupBy("group").agg(F.min("key").alias("first")), "group", "left").select("key", "group", "n_links", F.coalesce("first", "key").alias("first"))
