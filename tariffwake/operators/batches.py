"""Activation batches: position-aligned id arrays and the billing client's documents.

A batch holds the records of one kind whose lowest payment id falls in the
same span of ``batch_span`` ids, so its size is bounded by the span and no
group grows with the table.  Records are collected as whole structs, which
keeps NULL fields in place (collecting a bare column would drop them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.functions.text import id_text
from tariffwake.policy import KINDS

RECORD_ORDER = ("first_payment_id", "tariff_link_id", "user_id", "cost")
DOCUMENT_FIELDS = ("user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current")
ARRAY_COLUMNS = tuple(f"{f}_array" for f in DOCUMENT_FIELDS)
XML_SCHEMA = "array array<struct<_name:string, dim:array<string>>>"


def batch_id(first_payment_id: F.Column, batch_span: int) -> F.Column:
    return F.call_function("div", first_payment_id, F.lit(batch_span))


def _getter(name: str):
    return lambda e: e[name]


def batch_arrays(records: DataFrame, batch_span: int = 10000, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (kind, batch) with five id arrays in record order."""
    entry = F.struct(*[F.col(c).alias(f"o_{c}") for c in RECORD_ORDER], *[F.col(f).alias(f"v_{f}") for f in DOCUMENT_FIELDS])
    grouped = (
        records.withColumn("batch_id", batch_id(F.col("first_payment_id"), batch_span))
        .groupBy(*keys, "kind", "batch_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return grouped.select(
        *keys,
        "kind",
        "batch_id",
        F.size("entries").cast("bigint").alias("n_records"),
        *[F.transform("entries", _getter(f"v_{f}")).alias(f"{f}_array") for f in DOCUMENT_FIELDS],
    )


def document_xml(*arrays: F.Column) -> F.Column:
    """``<urfa>`` with one ``<array>`` of ``<dim>`` per field; NULL ids give empty dims."""
    parts = [F.lit("<urfa>")]
    for field, values in zip(DOCUMENT_FIELDS, arrays):
        parts.append(F.lit(f'<array name="{field}_array" dimension="1" comment="">'))
        parts.append(F.array_join(F.transform(values, lambda v: F.concat(F.lit("<dim>"), id_text(v), F.lit("</dim>"))), ""))
        parts.append(F.lit("</array>"))
    parts.append(F.lit("</urfa>"))
    return F.concat(*parts)


def kinds_frame(spark: SparkSession, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    return spark.createDataFrame([(k,) for k in kinds], "kind string")


def export_documents(spark: SparkSession, arrays: DataFrame, kinds: tuple[str, ...] = KINDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """One document per (kind, batch); a kind without records gets one empty document (batch_id NULL)."""
    docs = arrays.select(*keys, "kind", "batch_id", "n_records", document_xml(*[F.col(c) for c in ARRAY_COLUMNS]).alias("xml"))
    present = arrays.select(*keys, "kind").distinct()
    if keys:
        every_kind = F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")
        wanted = arrays.select(*keys).distinct().select(*keys, every_kind)
    else:
        wanted = kinds_frame(spark, kinds)
    empty_array = F.array().cast("array<bigint>")
    empty = wanted.join(present, [*keys, "kind"], "left_anti").select(
        *keys,
        "kind",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("n_records"),
        document_xml(*[empty_array] * len(DOCUMENT_FIELDS)).alias("xml"),
    )
    return docs.unionByName(empty)


def _field(parsed: F.Column, field: str) -> F.Column:
    match = F.filter(parsed["array"], lambda a: a["_name"] == f"{field}_array")
    dims = F.get(match, 0)["dim"]
    values = F.transform(F.coalesce(dims, F.array().cast("array<string>")), lambda v: F.when(F.trim(v) == "", None).otherwise(F.trim(v).cast("bigint")))
    return values


def _has_array(parsed: F.Column, field: str) -> F.Column:
    return F.exists(parsed["array"], lambda a: a["_name"] == f"{field}_array")


def document_problem(parsed: F.Column) -> F.Column:
    """What is wrong with a parsed document, NULL if nothing is."""
    sizes = [F.size(_field(parsed, f)) for f in DOCUMENT_FIELDS]
    complete = F.forall(F.array(*[_has_array(parsed, f) for f in DOCUMENT_FIELDS]), lambda found: found)
    return (
        F.when(parsed["array"].isNull(), F.lit("is not readable"))
        .when(~complete, F.lit("lacks an array"))
        .when(F.greatest(*sizes) != F.least(*sizes), F.lit("has arrays that differ in length"))
    )


def import_documents(docs: DataFrame, validate: bool = True) -> DataFrame:
    """One record per (document, position of a user id); missing dims read as NULL.

    A document that can't be read, lacks one of the five arrays or has arrays of
    different lengths fails the job with its other columns named, unless
    ``validate`` is off.
    """
    others = [c for c in docs.columns if c != "xml"]
    parsed = docs.select(*others, F.from_xml(F.col("xml"), XML_SCHEMA).alias("_doc"))
    if validate:
        problem = document_problem(F.col("_doc"))
        message = F.concat(F.lit("activation document "), F.to_json(F.struct(*others)) if others else F.lit(""), F.lit(" "), problem)
        parsed = parsed.filter(F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    arrays = parsed.select(*others, *[_field(F.col("_doc"), f).alias(f"{f}_array") for f in DOCUMENT_FIELDS])
    exploded = arrays.select(*others, *ARRAY_COLUMNS, F.posexplode("user_id_array").alias("pos", "_user"))
    return exploded.select(
        *others,
        F.col("pos").cast("int").alias("pos"),
        *[F.get(F.col(f"{f}_array"), F.col("pos")).alias(f) for f in DOCUMENT_FIELDS],
    )
