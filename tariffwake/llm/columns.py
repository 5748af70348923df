"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells documents apart even where ids are null or repeated; rows equal in id and text are one document."""
    return F.struct(doc_id.cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))
