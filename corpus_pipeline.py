"""Prepares the table of documents for language-model training, in stages.

Each stage takes what the one before kept and returns the columns of the
documents; the last one adds the order of the mix. Between stages the documents
are written as Parquet to the shared folder, so that a stage can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.llm import decontamination, kernel_quality, line_dedup, mixing, near_duplicates, queries
from tariffwake.llm.columns import document_key
from tariffwake.llm.document_stats import text_counts
from tariffwake.llm.storage import read_table, saved

LEAST_QUALITY = 0.7
LEAST_WORDS = 20


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labels in ``sf_dir``, scores under ``LEAST_QUALITY``.

    Where there is no label to learn from, all documents stay.
    """
    counted = saved(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "counts")
    labels = read_table(spark, sf_dir, "labels")
    if queries.quality_training(counted, labels).isEmpty():
        return docs
    model = queries.quality_model(counted, labels)
    return docs.filter(kernel_quality.quality_score(model, text_counts(F.col("text"))) >= LEAST_QUALITY)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of texts that an earlier document has.

    A document that loses some and has under ``LEAST_WORDS`` words left goes: what
    remains of a copy is no text to learn from.  Documents that lose nothing stay.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = line_dedup.remove_repeats(docs.select("doc_id", "text", F.struct(F.lit(None).alias(""), *others).alias("others")))
    words = F.size(F.filter(F.split("text", r"\s+"), lambda word: word != ""))
    cut = cut.filter((F.col("removed_chunks") == 0) | (words >= LEAST_WORDS))
    columns = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.filter("key != first").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("key"))
    return rows.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def unseen_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a question of the benchmark in ``sf_dir``."""
    found = decontamination.contained_questions(docs, read_table(spark, sf_dir, "benchmark")).select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("key"))
    return rows.join(found, "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order of the mix."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unseen_questions),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
