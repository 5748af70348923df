"""Finds credentials in texts: known formats, and high-entropy strings of unknown format.

Spans are ``kind:start:end`` in code points, end exclusive.  Null and empty
texts have none.  The formats ``assign``, ``access`` and ``hex`` are reported
wherever they match; ``entropy`` spans come on top and may overlap them.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

# A name that announces a secret, then a value of at least 12 characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Least entropy, in bits per character, of a window of each class; prose in one case stays below.
LEAST_BITS = {"digit": 3.1, "lower": 3.6, "mixed": 3.6}
# Long strings that are no secrets: identifiers and paths made of words, dates and times, UUIDs.
ALLOWED = (
    re.compile(r"[/_=+-]*+(?:[A-Z]?[a-z]{2,24}+(?![a-z])\d{0,4}+[/_=+-]*+)++"),
    re.compile(r"[A-Z]++(?:[_/=+-]++[A-Z]++)*+"),
    re.compile(r"\d{4}-\d\d-\d\d[\dTZ_+-]*+"),
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
)


def char_class(text: str) -> str:
    """``digit`` or ``lower`` for strings of one such class, else ``mixed``."""
    return "digit" if text.isdigit() else "lower" if text.isalpha() and text.islower() else "mixed"


def most_bits(text: str) -> float:
    """The highest Shannon entropy of any window; a step changes two counts, not the whole window."""
    weight = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]
    counts: dict[str, int] = {}
    total = 0.0
    least = math.inf
    for i, char in enumerate(text):
        if i >= WINDOW:
            old = text[i - WINDOW]
            counts[old] -= 1
            total += weight[counts[old]] - weight[counts[old] + 1]
        counts[char] = counts.get(char, 0) + 1
        total += weight[counts[char]] - weight[counts[char] - 1]
        if i >= WINDOW - 1:
            least = min(least, total)
    return math.log2(WINDOW) - least / WINDOW


def random_looking(text: str) -> bool:
    return most_bits(text) >= LEAST_BITS[char_class(text)] and not any(p.fullmatch(text) for p in ALLOWED)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("entropy", *m.span()) for m in CANDIDATE.finditer(text) if random_looking(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """An array of structs (kind, start, end) for a text column."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t)] for t in texts.to_pylist()], kind)

    return F.when(text.isNull(), F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")).otherwise(spans(text))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
