"""The filter report against running every order of the filters, one document at a time."""

import random
import re
from itertools import permutations

from tariffwake.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int"
WORDS = ["w%d" % i for i in range(150)]


def failed(docs, i, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(other is not None and i is not None and other < i and (t or "") == text for other, t, *_ in docs),
    }


def by_running(docs, labels):
    """Part, order and step with the counts of the report."""
    good, toxic = ({i for i, *label in labels if i is not None and label[k] == 1} for k in (0, 1))
    rows = [(lang or "", i, failed(docs, i, text or "")) for i, text, lang, *_ in docs]
    result = {}
    for part in {row[0] for row in rows}:
        own = [row[1:] for row in rows if row[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                fails = [r for r in own if r[1][name]]
                alone = sum(sum(f.values()) == 1 for _, f in fails)
                result[part, order, step] = [len(left), len(gone), len(fails) - len(gone), alone, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for name in "ABCDE":
            at = [(part, order, order.index(name) + 1) for order in map("".join, permutations("ABCDE"))]
            total = sum(result[k][1] for k in at)
            for k in at:
                result[k].append(total)
    return result


def made_up_documents():
    draw = random.Random(5)
    docs = []
    for i in range(60):
        words = draw.choices(WORDS[: draw.choice((40, 150))], k=draw.choice((20, 99, 100, 120))) if draw.random() < 0.5 else draw.sample(WORDS, draw.choice((99, 100, 140)))
        text = " ".join(words)
        text = text.upper() if draw.random() < 0.3 else text
        docs.append((i, text + draw.choice(("", "", " #", "\n|", " é")), draw.choice(("en", "de", "", None))))
    docs += [(60 + i, docs[draw.randrange(20)][1], draw.choice(("en", "de"))) for i in range(15)]
    docs += [(80, None, "en"), (81, "", "fr"), (None, docs[3][1], "en"), (None, "x", None), docs[7], docs[7], (90, "x", "de"), (7, "other", "en")]
    return [(*doc, "clash", 99) for doc in docs]


def test_report_equals_running_every_order(spark):
    docs = made_up_documents()
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, 70)] + [(5, 1, 0), (5, 0, None), (None, 1, 1), (1000, 1, 1)]
    labels = [(i, None if q is None else int(q), None if t is None else int(t)) for i, q, t in labels]
    masks = filter_audit.document_masks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = filter_audit.filter_interactions(masks).collect()
    assert {tuple(row[:3]): list(row[3:]) for row in rows} == by_running(docs, labels)
    assert len(rows) == 600 * 4


def test_fields_hold_large_counts_and_no_rows_give_none(spark):
    schema = "part string, mask int, good boolean, toxic boolean, n long"
    rows = filter_audit.filter_interactions(spark.createDataFrame([("en", 3, True, False, 2**56), ("en", 31, False, False, 2**56)], schema)).collect()
    first = next(row for row in rows if row.filter_order == "ABCDE" and row.step == 1)
    assert (first.removed, first.good_lost, first.kept, first.shapley) == (2**57, 2**56, 0, 60 * 2**56 + 24 * 2**56)
    assert filter_audit.filter_interactions(spark.createDataFrame([], schema)).isEmpty()
