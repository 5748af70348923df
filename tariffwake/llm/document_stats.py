"""Counts that describe a document's text: words, symbols, repeats, character kinds.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Null and empty texts have only zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_ended_lines",
)
RATIOS = (
    "log_words",
    "word_length",
    "symbol_share",
    "dup_line_share",
    "repeat_share",
    "line_length",
    "distinct_share",
    "upper_share",
    "digit_share",
    "mark_share",
    "ended_line_share",
)
WINDOW_WORDS = 8

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b"!?.,;:\"'()-", np.uint8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of eight words that occur at least twice in the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        windows = windows * _MULTIPLIER + ids[i : i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(of_byte.sum() - of_byte[0x80:0xC0].sum() - of_byte[_SPACES].sum()),
        int(of_byte[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        int(of_byte[ord("A") : ord("Z") + 1].sum()),
        int(of_byte[ord("0") : ord("9") + 1].sum()),
        int(of_byte[_MARKS].sum()),
        sum(line.rstrip()[-1] in b".!?:\"')" for line in lines),
    )


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)

    @F.arrow_udf(f"struct<{fields}>")
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([count_text(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], list(COUNTS))

    return counts(text.cast("binary"))


def ratios(counts: pa.StructArray) -> np.ndarray:
    """One row of ``RATIOS`` per document; they compare texts of different lengths."""
    c = dict(zip(COUNTS, (np.asarray(column, float) for column in counts.flatten()), strict=True))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            np.log1p(chars / words),
            np.minimum(c["n_symbols"] / words, 5),
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            np.log1p(words / lines),
            c["n_distinct_words"] / words,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            c["n_marks"] / chars,
            c["n_ended_lines"] / lines,
        ]
    )
