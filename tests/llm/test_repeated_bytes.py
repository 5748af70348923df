"""Cutting repeated bytes against a search through all earlier documents, and merged transforms against sorting."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tariffwake.llm.burrows_wheeler import Shard, equal_stretches
from tariffwake.llm.repeated_bytes import _block_pieces, anchors, cut_repeated_bytes, packed, part_of


def by_search(docs, length):
    """Every document checked stretch by stretch."""
    first = {}
    for doc_id, text, *_ in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            stretch = data[i : i + length]
            first[stretch] = min(doc_id, first.get(stretch, doc_id))
    result = []
    for doc_id, text, *_ in docs:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = sum(gone[i] and not gone[i + 1] for i in range(len(data)))
        result.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(result, key=str)


def made_up_documents():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passages = [text(25) for _ in range(6)]
    docs = []
    for i in range(150):
        parts = [text(draw.randint(0, 40)) for _ in range(3)]
        parts.insert(1, draw.choice(passages)[draw.randint(0, 30) :] if draw.random() < 0.6 else "")
        docs.append((i * 3 % 150, " ".join(parts)))
    docs += [(200 + i, docs[7][1]) for i in range(40)] + [(300, docs[7][1][:90] + "x" + docs[7][1][90:])]
    docs += [(400, None), (401, ""), (402, "short"), (None, docs[7][1]), docs[9], docs[9], (9, docs[11][1]), (403, "a" * 400), (404, "b" + "a" * 120), (405, "ab" * 99)]
    return [(*doc, "clash") for doc in docs]


@pytest.mark.parametrize("crowded", [100_000, 5])
def test_cuts_equal_those_by_search(spark, crowded):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id long, text string, block string").repartition(3)
    cut = cut_repeated_bytes(table, block_bytes=8_000, crowded=crowded)
    assert sorted(((*row[:4], bytes(row.kept)) for row in cut.collect()), key=str) == by_search(docs, 50)


def test_anchors_spread_evenly_over_parts():
    data = np.random.default_rng(2).integers(97, 123, 200_000, np.uint8)
    share = np.bincount(part_of(anchors(data, np.zeros(1, np.int64), 50)[2], 20), minlength=20)
    assert share.max() < 1.3 * share.mean()


def test_pieces_travel_in_less_room_than_their_text():
    docs = [(i, (text or "").encode()) for i, (_, text, _) in enumerate(made_up_documents())]
    block = pa.table({"block": [0] * len(docs), "doc_id": [i for i, _ in docs], "text": [text for _, text in docs]})
    names = np.unique(np.concatenate([anchors(np.frombuffer(text, np.uint8), np.zeros(1, np.int64), 50)[2] for _, text in docs]))
    sent = _block_pieces(50, 2)(block, pa.table({"usual": [packed(names)], "crowded": [b""]}))
    assert sent.num_rows == 2
    assert sent.nbytes < 50 * sum(sent["n"].to_pylist())


def test_no_documents(spark):
    assert cut_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_merged_transforms_find_all_equal_stretches():
    draw = random.Random(1)
    for i in range(300):
        strings = [bytes(draw.choices(b"ab\0", k=draw.randint(0, 14))) * draw.choice((1, 3)) for _ in range(draw.randint(0, 9))]
        cut, length = draw.randint(0, len(strings)), draw.randint(1, 20)
        places, interval = equal_stretches(Shard(strings[:cut]), Shard(strings[cut:]), length)
        found, expected, text = {}, {}, b"".join(s + b"\xff" for s in strings)
        for place, number in zip(places.tolist(), interval.tolist(), strict=True):
            found.setdefault(number, set()).add(place)
        for place in range(len(text) - length + 1):
            stretch = text[place : place + length]
            if b"\xff" not in stretch:
                expected.setdefault(stretch, set()).add(place)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
