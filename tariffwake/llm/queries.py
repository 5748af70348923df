"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.llm import decontamination, filter_audit, kernel_quality, line_dedup, mixing, near_duplicates, ngram_scores, quality_trees, repeated_bytes, secret_scan, toxicity, warc
from tariffwake.llm.document_stats import text_counts
from tariffwake.llm.storage import read_table, saved
from tariffwake.sources.workspace import fresh_dir


def fold(parts: int) -> Column:
    """A document's fold, which decides whether its label may be learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled(rows: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``rows`` whose document has the label ``name``, as column ``label``."""
    known = labels.select("doc_id", F.col(name).alias("label")).filter("label is not null")
    return rows.join(known.dropDuplicates(["doc_id"]), "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: type, digest and size of its payload."""
    archives = fresh_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), archives)
    records = warc.read_records(index, archives)
    return records.select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "url", "archive", "offset", "length"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold(5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).filter("label is not null").filter(fold(5) != 0)
    # The sample is taken from the labels alone, so that it is small enough to meet the texts where they are.
    sample = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_ROWS)
    training = docs.join(F.broadcast(sample), "doc_id").select("text", "label")
    score = toxicity.toxicity_score(toxicity.fit(training), F.col("text"))
    return docs.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_training(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """``counts`` and ``label`` of all labelled documents outside the held-out quarter."""
    return labelled(counted.filter(fold(4) != 2), labels, "quality").select("counts", F.col("label").cast("double"))


def quality_model(counted: DataFrame, labels: DataFrame) -> kernel_quality.KernelModel:
    """Learnt from the rows of ``quality_training``."""
    return kernel_quality.fit(quality_training(counted, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents")
    counted = saved(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "counts")
    model = quality_model(counted, read_table(spark, folder, "labels"))
    scored = counted.select("doc_id", (fold(4) == 2).alias("held_out"), kernel_quality.quality_score(model, F.col("counts")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether fixed limits reject it, and whether learned rules keep it."""
    docs = read_table(spark, folder, "documents")
    counted = saved(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "counts")
    training = labelled(counted, read_table(spark, folder, "labels"), "quality").select("counts", F.col("label").cast("double"))
    score = quality_trees.tree_score(quality_trees.fit(training), F.col("counts"))
    rows = counted.select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words", score.alias("score"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, by kind, and a digest of the spans of known formats."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, F.lit(k))) for k in secret_scan.KINDS]
    base = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *((F.size(kinds) - n).cast("long").alias(f"n_{k}") for k, n in zip(secret_scan.KINDS, counts, strict=True)),
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("found")).alias("spans"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.remove_repeats(docs).select("doc_id", "text", "removed_chunks")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark question, as it is or with other values."""
    found = decontamination.contained_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("key.doc_id", "item_id", "share", "reworded")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that keeps the sources' target mix throughout."""
    return mixing.mix(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the lowest document of its group of near duplicates, and its number of similar texts."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("key.doc_id", F.col("first.doc_id").alias("class_id"), "n_links")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of every document."""
    return ngram_scores.score_documents(read_table(spark, folder, "documents"))


def filter_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in each order they can run in."""
    return filter_audit.filter_interactions(filter_audit.document_masks(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has in stretches of 50 bytes, and a digest of the rest."""
    cut = repeated_bytes.cut_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
