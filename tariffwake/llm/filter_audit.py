"""How much each filter removes from a corpus, for every order in which the filters can run.

A document is described by a mask: bit i is set if it fails filter i.  The mask
alone decides at which step of each order the document goes, so each mask has one
big integer with a 64-bit field per order and step, holding one where a document
with that mask is removed.  The integers of all documents of a part add up to
all removals at once; a field can't overflow into the next one, since it has room
for more documents than a table can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

FIELD_BYTES = 8
RULES = "ABCD"
REPEATED = "E"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_rules(text: bytes | None) -> int:
    """Mask of the ``RULES`` that a text fails.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of
    the characters are capitals from A to Z.  D: it holds one of ``#$%&*|``.
    """
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, _CONTINUATIONS))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * chars,
        len(text.translate(None, b"#$%&*|")) < len(text),
    )
    return sum(fail << i for i, fail in enumerate(fails))


@F.arrow_udf(IntegerType())
def rule_mask(texts: pa.Array) -> pa.Array:
    return pa.array([failed_rules(text) for text in texts.to_pylist()], pa.int32())


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted (``n``) by ``part``, ``mask`` of failed filters, and labels ``good`` and ``toxic``.

    The part is the document's ``lang``, null as an empty string; a null text is an
    empty one.  Filter E, the mask's last bit, fails if a smaller ``doc_id`` has the
    same text.  Rows that repeat an id and text don't fail it by each other, and
    rows without an id neither fail it nor make others fail.  A label counts if any
    row of ``labels`` with the document's id has it.
    """
    known = labels.groupBy("doc_id").agg(*[F.bool_or(F.col(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), rule_mask(text.cast("binary")).alias("mask"), F.sha2(text, 256).alias("digest"))
    rows = rows.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])

    # Equal texts are reduced to a few rows before they meet, however many copies there are.
    kind = ("part", "mask", "good", "toxic")
    rows = rows.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    has_id = F.col("doc_id").isNotNull()
    alike = rows.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"),
        F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("without_id"),
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    spared = F.col("without_id") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = alike.withColumn("spared", spared).select(
        *[c for c in kind if c != "mask"],
        F.inline(
            F.array(
                F.struct("mask", F.col("spared").alias("n")),
                F.struct((F.col("mask") + (1 << len(RULES))).alias("mask"), (F.col("n") - F.col("spared")).alias("n")),
            )
        ),
    )
    return split.filter("n > 0").groupBy(*kind).agg(F.sum("n").alias("n"))


def removals(filters: str) -> tuple[list[str], list[int]]:
    """All orders of ``filters``, and for every mask the integer that marks where each order removes its documents."""
    orders = ["".join(order) for order in permutations(filters)]
    packed = [0] * (1 << len(filters))
    for mask in range(1, len(packed)):
        failed = {name for i, name in enumerate(filters) if mask >> i & 1}
        for i, order in enumerate(orders):
            step = next(step for step, name in enumerate(order) if name in failed)
            packed[mask] |= 1 << 8 * FIELD_BYTES * (i * len(filters) + step)
    return orders, packed


def _part_report(filters: str) -> Callable[[pa.Table], pa.Table]:
    orders, packed = removals(filters)
    shape = (len(orders), len(filters))

    def unpacked(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(FIELD_BYTES * shape[0] * shape[1], "little"), "<i8").reshape(shape)

    def report(counted: pa.Table) -> pa.Table:
        rows = counted.to_pylist()
        removed, good, toxic = (
            unpacked(sum(row["n"] * packed[row["mask"]] for row in rows if label is None or row[label])) for label in (None, "good", "toxic")
        )
        kept = sum(row["n"] for row in rows) - removed.cumsum(axis=1)
        at = np.array([[filters.index(name) for name in order] for order in orders])
        # A filter that runs first removes all that fail it; one that runs last, those that fail nothing else.
        fails, alone = (removed[[np.flatnonzero(at[:, step] == f)[0] for f in range(len(filters))], step] for step in (0, -1))
        over_orders = np.array([removed[at == f].sum() for f in range(len(filters))])
        columns = (kept, removed, fails[at] - removed, alone[at], good, toxic, over_orders[at])
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        names = [order for order in orders for _ in filters]
        return pa.table([pa.array([rows[0]["part"]] * len(names)), names, steps, *[c.ravel() for c in columns]], [f.split()[0] for f in _RESULT.split(", ")])

    return report


def filter_interactions(masks: DataFrame, filters: str = RULES + REPEATED) -> DataFrame:
    """One row per part, order of the ``filters`` and step of it, from rows like those of ``document_masks``.

    Of the part's documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter, but went earlier), ``unique_fails`` (they
    fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here, by label),
    and ``shapley``, the filter's removals summed over all orders.  A part has rows
    even where nothing is removed; an empty table gives none.
    """
    counted = masks.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    return counted.groupBy("part").applyInArrow(_part_report(filters), _RESULT)
