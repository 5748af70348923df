"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that labelled toxic documents use
and others don't.  It is a trie; a Levenshtein automaton runs along it, so one
walk over a word tells whether the word is within one edit of any term.  Each
hit is then weighed in its context: between quotation marks it counts as
reported speech, near other hits as abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.storage import saved

PREFIXES = (4, 5, 6)
FUZZY_LENGTH = 5
CONTEXT_WORDS = 8
EDGES = ".,;:!?\"'()[]{}<>|*#-_…“”„«»‘’"
OPENING, CLOSING = "\"'“„«‘", "\"'”“»’"
CACHED_WORDS = 500_000
TRAINING_ROWS = 60_000


class Lexicon:
    """Terms as a trie, read by a Levenshtein automaton for at most one edit.

    A term ending in ``*`` stands for every word that begins so, without edits.
    The automaton's states are sets of (trie node, edits); they are worked out
    when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[set[str]] = [set()]  # "word": a term ends here, "fuzzy": also with an edit, "start": any continuation
        for term in terms:
            node = 0
            for char in term.removesuffix("*"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(set())
                node = self.children[node][char]
            self.ends[node] |= {"start"} if term.endswith("*") else {"word", "fuzzy"} if len(term) >= FUZZY_LENGTH else {"word"}
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """-1 when nothing can follow, -2 when a word beginning has been read."""
        if any("start" in self.ends[node] and not edits for node, edits in pairs):
            return -2
        key = frozenset(p for p in pairs if p[1] == 0 or (p[0], 0) not in pairs)
        if not key:
            return -1
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.ids[key]

    def _step(self, state: int, char: str) -> int:
        pairs = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if char in children:
                pairs.add((children[char], edits))
            if not edits:
                pairs.add((node, 1))
                for child in children.values():
                    pairs.add((child, 1))
                    if char in self.children[child]:
                        pairs.add((self.children[child][char], 1))
        self.steps[state][char] = at = self._state(pairs)
        return at

    def edits(self, word: str) -> int | None:
        """0 for a term, 1 for a word one edit away from a term, else None."""
        state = self.start
        for char in word:
            at = self.steps[state].get(char)
            state = self._step(state, char) if at is None else at
            if state < 0:
                return None if state == -1 else 0
        found = [edits for node, edits in self.states[state] if ("fuzzy" if edits else "word") in self.ends[node]]
        found += [1 for node, edits in self.states[state] if not edits for child in self.children[node].values() if "fuzzy" in self.ends[child]]
        return min(found, default=None)


@dataclass
class WordHits(dict):
    """Remembers for each written word whether the lexicon knows it; starts anew when it has grown large."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon([]))

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        edits = self.lexicon.edits(word.strip(EDGES).lower())
        self[word] = hit = 0 if edits is None else 2 - edits
        return hit


def context_features(text: str | None, hits: WordHits) -> tuple[float, ...]:
    """Exact hits, misspelled hits, quoted hits, hits near others (all log-scaled), and hits per word."""
    words = text.split() if text else []
    kinds = list(map(hits.__getitem__, words))
    at = [i for i, kind in enumerate(kinds) if kind]
    if not at:
        return (0.0,) * 5
    exact = fuzzy = quoted = crowded = 0
    for k, i in enumerate(at):
        before, after = words[max(0, i - CONTEXT_WORDS) : i + 1], words[i : i + CONTEXT_WORDS + 1]
        if any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for w in after):
            quoted += 1
        elif kinds[i] == 2:
            exact += 1
        else:
            fuzzy += 1
        crowded += k > 0 and i - at[k - 1] <= CONTEXT_WORDS
    return (*(math.log1p(n) for n in (exact, fuzzy, quoted, crowded)), min(1.0, 20 * (exact + fuzzy) / len(words)))


@dataclass(frozen=True)
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def features(self, texts: list[str | None], hits: WordHits) -> np.ndarray:
        x = np.array([context_features(t, hits) for t in texts]).reshape(-1, 5)
        return np.column_stack([x, x[:, :3] > 0, np.ones(len(x))])

    def score(self, texts: list[str | None], hits: WordHits) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts, hits) @ self.weights, -30, 30)))


def worth_keeping(found: dict[str, int]) -> list[str]:
    """All words, and those beginnings that cover far more documents than any one word or a shorter beginning does."""
    words = {term for term in found if not term.endswith("*")}
    most: dict[str, int] = {}
    for word in words:
        for n in PREFIXES:
            most[word[:n]] = max(most.get(word[:n], 0), found[word])
    stems: set[str] = set()
    for stem in sorted((term[:-1] for term in found.keys() - words), key=len):
        if found[f"{stem}*"] > 1.5 * most.get(stem, 0) and not any(stem[:n] in stems for n in PREFIXES):
            stems.add(stem)
    return sorted(words | {f"{stem}*" for stem in stems})


def telling_terms(training: DataFrame, max_terms: int) -> list[str]:
    """Words and word beginnings that mark toxic documents beyond chance.

    Evidence is the likelihood ratio of a term's documents being toxic; the bar
    rises with the number of terms seen, so that rare words don't pass by luck.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = {w.strip(EDGES) for w in set((text or "").lower().split())}
                words = {w for w in words if re.fullmatch(r"[^\W\d_]{3,40}", w)}
                seen[label].update(words | {f"{w[:n]}*" for w in words for n in PREFIXES if len(w) >= n} | {""})
        terms = list(seen[0].keys() | seen[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    counts = training.mapInArrow(count, "term string, clean bigint, toxic bigint")
    counts = saved(counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "terms")
    whole = counts.filter("term = ''").first()
    if not whole or not whole.toxic or not whole.clean:
        return []
    base = whole.toxic / (whole.toxic + whole.clean)
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    evidence = n * (share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0))
    bar = math.log(whole.toxic + whole.clean) + 8
    found = counts.filter((F.col("term") != "") & (share > max(0.8, base))).filter(evidence > bar)
    rows = found.orderBy(F.desc(evidence), "term").limit(max_terms).collect()
    return worth_keeping({r.term: r.toxic for r in rows})


def fit(training: DataFrame, max_rows: int = TRAINING_ROWS, max_terms: int = 5_000, ridge: float = 1.0) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (0 or 1) of up to about ``max_rows`` rows.

    A larger training set is thinned by a hash of the text.  The lexicon keeps the
    ``max_terms`` terms with most evidence.
    """
    n = training.count()
    if n > max_rows:
        training = training.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))
    terms = telling_terms(training, max_terms)
    model = ToxicityModel(terms, np.zeros(9))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = WordHits(lexicon=Lexicon(terms))
        for batch in batches:
            x = model.features(batch["text"].to_pylist(), hits)
            yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch["label"]], ["x", "label"])

    rows = training.select("text", F.col("label").cast("int").alias("label")).mapInArrow(features, "x array<double>, label int").toPandas()
    if not len(rows):
        return ToxicityModel(terms, np.r_[np.zeros(8), -5.0])
    x, y = np.stack(rows["x"]), rows["label"].to_numpy(float)
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's steps for ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
    return ToxicityModel(terms, weights)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is toxic; null and empty texts get that of a text without hits."""
    hits: list[WordHits] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not hits:
            hits.append(WordHits(lexicon=Lexicon(model.terms)))
        return pa.array(model.score(texts.to_pylist(), hits[0]))

    return score(text)
