"""Runs of repeated words against trying every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from tariffwake.llm.periodic_runs import find_runs, run_report


def every_run(words, min_words, rounds):
    """All runs by definition: maximal stretches for each period, kept for their smallest one."""
    n, found = len(words), {}
    for period in range(1, n // rounds + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_words, rounds * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    parts = []
    while len(parts) < 4:
        unit = draw.choices("abcde"[: draw.randint(1, 5)], k=draw.randint(1, 12))
        parts.append((unit * draw.randint(1, 12))[: draw.randint(1, 70)])
    return [word for part in parts for word in part]


@pytest.mark.parametrize("limits", [(24, 3), (6, 3), (2, 2), (10, 4)])
def test_runs_equal_those_found_by_trying_all(limits):
    draw = random.Random(11)
    for _ in range(300):
        words = made_up_words(draw)
        assert find_runs(np.unique(words, return_inverse=True)[1], *limits) == every_run(words, *limits), words


def test_long_texts_of_one_word_or_one_long_round():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.tile(np.arange(30_000), 5)) == [(0, 150_000, 30_000)]
    assert find_runs(np.arange(200_000)) == []


def test_report_of_documents(spark):
    phrase = " ".join(["so\tit  goes\non"] * 8)
    rows = [(1, f"Then {phrase} end", 9), (1, f"Then {phrase} end", 9), (2, None, 9), (3, "", 9), (None, " a b ", 9), (4, "a b " * 12 + "c d e " * 12, 9)]
    report = run_report(spark.createDataFrame(rows, "doc_id long, text string, n_runs int")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    once = (1, 1, 1, 32, 4, 8000, sha("1,32,4\n"), sha("Then so it goes on end"))
    empty = (0, None, None, None, None, sha(""))
    assert sorted(map(tuple, report), key=str) == sorted(
        [once, once, (2, *empty, sha("")), (3, *empty, sha("")), (None, *empty, sha("a b")), (4, 2, 0, 24, 2, 12000, sha("0,24,2\n24,36,3\n"), sha("a b c d e"))], key=str
    )
