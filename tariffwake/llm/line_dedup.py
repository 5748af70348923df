"""Removes passages that occur elsewhere in the corpus, wherever they begin and end.

A text is cut into its words. Rolling hashes over two words choose the chunk
boundaries: a chunk starts where the hash is lower than at the two places before and
after it, five words apart on average. Boundaries depend on nearby content only,
and a passage gets the same chunks wherever it stands, but for its edges. Of
chunks with equal bytes, the one in the document with the lowest id, and there the
first, stays. The others go where they stand in a row of ``LEAST_CHARS`` characters,
since shorter ones recur by chance.

Null and empty texts stay as they are. Rows equal in id and text count as one
document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffwake.llm.columns import document_key, let
from tariffwake.llm.storage import saved

# The smallest lines are words, as a passage may stand within one line of text.
LINE_ENDS = r"(?<=[ \n])"
# A passage of 50 words keeps more than this without the chunks cut by its edges.
LEAST_CHARS = 100


def chunk_starts(lines: Column) -> Column:
    """The number of each chunk's first line, and at last the number of lines."""

    def starts(hashes: Column) -> Column:
        def first(i: Column) -> Column:
            here = F.get(hashes, i)
            before = (here < F.get(hashes, i - 1)) & (here < F.get(hashes, i - 2))
            return (i == 0) | (before & (here <= F.get(hashes, i + 1)) & (here <= F.get(hashes, i + 2)))

        return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), first)

    # The hash of a line is the seed for that of the line before it.
    rolling = F.transform(lines, lambda line, i: F.xxhash64(line, F.get(lines, i - 1)))
    return F.concat(let(rolling, starts), F.array(F.size(lines)))


def with_chunks(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of a text's lines and chunk starts."""
    return let(F.split(text, LINE_ENDS), lambda lines: let(chunk_starts(lines), lambda starts: body(lines, starts)))


def chunk_text(lines: Column, starts: Column, first: Column, last: Column | None = None) -> Column:
    """The text of one chunk, or of all from ``first`` to ``last``."""
    begin, end = F.get(starts, first), F.get(starts, (first if last is None else last) + 1)
    return F.array_join(F.slice(lines, begin + 1, end - begin), "")


def all_chunks(starts: Column) -> Column:
    return F.sequence(F.lit(0), F.size(starts) - 2)


def in_passages(chunks: Column, lines: Column, starts: Column, least_chars: int) -> Column:
    """Those of the numbered ``chunks`` that follow each other for at least ``least_chars`` characters."""

    def rows(at: Column) -> Column:
        firsts = F.filter(at, lambda chunk, i: ~F.get(at, i - 1).eqNullSafe(chunk - 1))
        lasts = F.filter(at, lambda chunk, i: ~F.get(at, i + 1).eqNullSafe(chunk + 1))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    long = F.filter(let(F.array_sort(chunks), rows), lambda r: F.length(chunk_text(lines, starts, r["first"], r["last"])) >= least_chars)
    return F.flatten(F.transform(long, lambda r: F.sequence(r["first"], r["last"])))


def document_number() -> Column:
    return F.xxhash64("doc_id", "text").alias("number")


def candidate_chunks(docs: DataFrame) -> DataFrame:
    """Per document ``number``, the ``chunks`` whose hash occurs in another place too."""
    hashes = with_chunks(F.col("text"), lambda lines, starts: F.transform(all_chunks(starts), lambda i: F.xxhash64(chunk_text(lines, starts, i))))
    # Spark would work the array out a second time to leave out empty ones, were this not an outer explode.
    spots = docs.select(document_number(), F.posexplode_outer(hashes).alias("chunk", "hash")).filter("hash is not null")
    # Counted beside its rows, as a join with the counts would need every text to be cut twice.
    places = F.count("*").over(Window.partitionBy("hash")).alias("places")
    return spots.select("*", places).filter("places > 1").groupBy("number").agg(F.collect_set("chunk").alias("chunks"))


def repeated_chunks(docs: DataFrame, least_chars: int) -> DataFrame:
    """Chunks that an earlier place has too: ``key`` of the document and ``chunks``, their numbers in it.

    Hashes alone find the candidates; only their text is then moved and compared.
    Should different texts have one hash, none of them goes.
    """

    def texts(lines: Column, starts: Column) -> Column:
        one = lambda i: F.struct(i.alias("chunk"), chunk_text(lines, starts, i).alias("text"))
        return F.transform(in_passages(F.col("chunks"), lines, starts, least_chars), one)

    key = document_key(F.col("doc_id"), F.col("text")).alias("key")
    rows = docs.select(document_number(), key, "text").join(candidate_chunks(docs), "number").select("key", F.inline_outer(with_chunks(F.col("text"), texts)))
    rows = saved(rows.filter("chunk is not null").withColumn("hash", F.xxhash64("text")), "repeated-chunks")
    at = F.struct("key", "chunk")
    first = rows.groupBy("hash").agg(F.min(at).alias("first"), (F.min("text") == F.max("text")).alias("equal")).filter("equal")
    copies = rows.select("key", "chunk", "hash").join(first, "hash").filter(at != F.col("first"))
    return copies.groupBy("key").agg(F.collect_set("chunk").alias("chunks"))


def remove_repeats(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_chunks``, the number of chunks in them."""
    rows = docs.select(F.struct("*").alias("row"), document_key(F.col("doc_id"), F.col("text")).alias("key"))
    rows = rows.join(repeated_chunks(docs, least_chars), "key", "left")

    def rest(lines: Column, starts: Column) -> Column:
        def without(gone: Column) -> Column:
            left = F.transform(F.array_except(all_chunks(starts), gone), lambda i: chunk_text(lines, starts, i))
            return F.struct(F.array_join(left, "").alias("text"), F.size(gone).alias("removed"))

        return let(in_passages(F.col("chunks"), lines, starts, least_chars), without)

    whole = F.struct(F.col("row.text").alias("text"), F.lit(0).alias("removed"))
    rows = rows.select("row", F.when(F.col("chunks").isNull(), whole).otherwise(with_chunks(F.col("row.text"), rest)).alias("cut"))
    others = [F.col("row")[c].alias(c) if c != "text" else F.col("cut.text") for c in docs.columns if c != "removed_chunks"]
    return rows.select(*others, F.col("cut.removed").alias("removed_chunks"))
