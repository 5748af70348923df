"""Finds documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined with those of the benchmark;
windows of mostly placeholders are hashed by their own words. Windows travel
without their text. Documents in which some are found are read again, and the whole
question is laid beside the document there. A window of it counts
when each word is the same or fills a slot of the same type, and a question is
found when enough of its different windows count.

Slots must be filled consistently: a value of the question that stands for
several values within one occurrence takes the windows that hold it out of the
count. Several values may become one.

Null and empty texts contain nothing. A question shorter than a window is one
window of its own length. One under ``LEAST_WORDS`` words or ``LEAST_LETTERS``
letters, like "Why?" or "What is it?", is never reported, since it stands in many
texts that have nothing to do with it. Equal questions are reported each; rows
equal in id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.columns import document_key, let

WINDOW = 8
LEAST_WORDS = 3
LEAST_LETTERS = 12
BROADCAST_WINDOWS = 1_000_000
# Units that follow a number in questions.
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|yards?|miles?|mg|g|kg|grams?|pounds?|ounces?|tons?|ml|l|lit(?:re|er)s?|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent"
)
AROUND_LETTERS = r"(?<=[\p{L}>])[\p{Punct}&&[^<>]]+|[\p{Punct}&&[^<>]]+(?=[\p{L}<])"
# Signs, currencies and per cent belong to a number.
AROUND_NUMBERS = r"(?<=[\d%])[\p{Punct}&&[^%]]+(?= |$)|(?<= |^)[\p{Punct}&&[^$+-]]+(?=[\d$€£+-])"
# Each step keeps the number of words, so that templates and texts can be laid side by side.
TEMPLATE_STEPS = (
    (r"(?<=[\p{L}\d,] )\p{Lu}\p{Ll}+", "<name>"),
    (r"[+-]?[$€£]?\d(?:[\d.,:/]*\d)?%?", "<number>"),
    (rf"(?<=<number> )(?:{UNITS})\b", "<unit>"),
    (AROUND_LETTERS, ""),
)
WORD_STEPS = ((AROUND_LETTERS, ""), (AROUND_NUMBERS, ""))


def words_of(text: Column, steps: tuple[tuple[str, str], ...]) -> Column:
    """The words of a text in lower case, after the replacements of ``steps``."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return F.split(F.lower(text), " ")


def with_words(rows: DataFrame) -> DataFrame:
    """Rows that have a text, with its ``words`` and its ``template``, in which placeholders stand for values."""
    return rows.filter(F.col("text").rlike(r"\S")).select("*", words_of(F.col("text"), WORD_STEPS).alias("words"), words_of(F.col("text"), TEMPLATE_STEPS).alias("template"))


def is_slot(word: Column) -> Column:
    return word.startswith("<name>") | word.startswith("<number>") | word.startswith("<unit>")


def window_hashes(words: Column, template: Column, length: int) -> Column:
    """One hash per window of ``length`` words; null for a text that has fewer."""
    most = length // 2
    places = F.sequence(F.lit(0), F.size(template) - length)
    # What stands before a text decides whether its first word looks like a name or unit, so a window begins with the word itself.
    first = F.zip_with(template, words, lambda t, w: F.when(t.startswith("<name>") | t.startswith("<unit>"), w).otherwise(t))

    def window(begin: Column, rest: Column, i: Column) -> list[Column]:
        return [F.get(begin, i), *(F.get(rest, i + k) for k in range(1, length))]

    def by_template(begin: Column) -> Column:
        own = F.struct(*(F.transform(c, lambda w: F.xxhash64(w)).alias(n) for n, c in (("begin", begin), ("rest", template))))
        return let(own, lambda o: F.transform(places, lambda i: F.xxhash64(*window(o["begin"], o["rest"], i))))

    def by_either(begin: Column) -> Column:
        def hashed(i: Column) -> Column:
            own = window(begin, template, i)
            slots = sum((is_slot(w).cast("int") for w in own), F.lit(0))
            return F.when(slots > most, F.xxhash64(*window(words, words, i))).otherwise(F.xxhash64(*(F.xxhash64(w) for w in own)))

        return F.transform(places, hashed)

    slot_places = F.filter(F.transform(template, lambda w, i: F.when(is_slot(w), i)), lambda i: i.isNotNull())
    near = lambda p: F.zip_with(p, F.slice(p, most + 1, F.size(p)), lambda a, b: b - a < length)
    crowded = let(slot_places, lambda p: F.exists(near(p), lambda x: x))
    return F.when(F.size(template) >= length, let(first, lambda begin: F.when(crowded, by_either(begin)).otherwise(by_template(begin))))


def windows(rows: DataFrame, lengths: list[int], *kept: str) -> DataFrame:
    """The ``kept`` columns of ``rows`` once per window: its ``length``, ``place`` and ``hash``.

    Keep none that hold a text: a long one has thousands of windows.
    """
    # Outer forms, since the others add a filter that works out all hashes a second time.
    sizes = let(F.struct("words", "template"), lambda t: F.array(*(F.struct(F.lit(n).alias("length"), window_hashes(t["words"], t["template"], n).alias("hashes")) for n in lengths)))
    each = rows.select(*kept, sizes.alias("sizes")).select(*kept, F.explode_outer("sizes").alias("size"))
    return each.select(*kept, F.col("size.length").alias("length"), F.posexplode_outer("size.hashes").alias("place", "hash"))


def counted_places(pairs: Column, length: Column) -> Column:
    """Places of the windows that count in one occurrence, and whether their slots have other values."""

    def window(i: Column) -> Column:
        return F.slice(pairs, i + 1, length)

    def filled(places: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(places, lambda i: F.filter(window(i), lambda p: p["slot"]))))

    def consistent(places: Column) -> Column:
        several = lambda ps: F.filter(ps, lambda p: F.exists(ps, lambda q: (q["old"] == p["old"]) & (q["new"] != p["new"])))
        olds = let(filled(places), lambda ps: F.transform(several(ps), lambda p: p["old"]))
        return let(olds, lambda bad: F.filter(places, lambda i: ~F.exists(window(i), lambda p: p["slot"] & F.array_contains(bad, p["old"]))))

    fitting = F.filter(F.sequence(F.lit(0), F.size(pairs) - length), lambda i: F.forall(window(i), lambda p: p["fits"]))
    result = lambda places: F.struct(places.alias("places"), F.exists(filled(places), lambda p: p["old"] != p["new"]).alias("reworded"))
    return let(let(fitting, consistent), result)


def contained_questions(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Per document and question it contains: ``key``, ``item_id``, ``share`` of windows found, ``reworded`` slots or not."""
    length = F.least(F.size("template"), F.lit(WINDOW))
    questions = with_words(benchmark.select("item_id", "text")).withColumn("question", F.xxhash64("text")).drop("text").dropDuplicates(["item_id", "question"])
    questions = questions.filter((F.size("words") >= LEAST_WORDS) & (F.length(F.array_join("words", "")) >= LEAST_LETTERS))
    lengths = sorted(r[0] for r in questions.select(length).distinct().collect()) or [WINDOW]
    different = questions.drop("item_id").dropDuplicates(["question"]).withColumn("n_words", F.size("template"))
    wanted = windows(different, lengths, "question", "n_words").filter(F.col("length") == F.least("n_words", F.lit(WINDOW)))
    wanted = wanted.select("question", "n_words", F.col("place").alias("item_place"), "hash")
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted, questions = F.broadcast(wanted), F.broadcast(questions)

    docs = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    found = windows(with_words(docs), lengths, "key").join(wanted, "hash")
    spot = F.struct("question", "n_words", (F.col("place") - F.col("item_place")).alias("offset"))
    spots = found.groupBy("key").agg(F.collect_set(spot).alias("spots"))

    def laid_beside(text: Column) -> Column:
        def part(spot: Column) -> Column:
            word = lambda i: F.struct(*(F.get(text[c], spot["offset"] + i).alias(c) for c in ("words", "template")))
            return F.struct(spot["question"].alias("question"), F.transform(F.sequence(F.lit(0), spot["n_words"] - 1), word).alias("beside"))

        return F.transform("spots", part)

    once = with_words(docs.join(spots, "key")).select("key", F.inline_outer(let(F.struct("words", "template"), laid_beside))).join(questions, "question")

    def pair(old: Column, new: Column) -> Column:
        alike = old["template"].eqNullSafe(new["template"])
        fits = alike | old["words"].eqNullSafe(new["words"])
        return F.struct(old["words"].alias("old"), new["words"].alias("new"), fits.alias("fits"), (alike & is_slot(old["template"])).alias("slot"))

    pairs = F.zip_with(F.arrays_zip("words", "template"), "beside", pair)
    once = once.select("key", "item_id", "question", (F.size("template") - length + 1).alias("item_windows"), let(pairs, lambda p: counted_places(p, length)).alias("found"))
    share = F.size(F.array_distinct(F.flatten(F.collect_set("found.places")))) / F.first("item_windows")
    return once.groupBy("key", "item_id", "question").agg(share.alias("share"), F.max("found.reworded").alias("reworded")).drop("question").filter(F.col("share") >= least_share)
