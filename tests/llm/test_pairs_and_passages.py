"""Line dedup, decontamination, near duplicates and components against brute force on small made-up rows."""

import itertools
import random

import pytest

from tariffwake.llm import near_duplicates as near
from tariffwake.llm.components import connected
from tariffwake.llm.decontamination import contained_questions
from tariffwake.llm.line_dedup import candidate_chunks, remove_repeats
from tariffwake.llm.near_duplicates import near_duplicates

COLUMNS = "doc_id long, text string, key string, hash int, place int"


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in texts], COLUMNS)


def test_a_repeated_passage_stays_only_in_the_lowest_document(spark):
    rng = random.Random(1)
    lines = lambda n: [" ".join(words(rng, 9)) + "." for _ in range(n)]
    passage = lines(12)
    own = {i: (lines(4), lines(4)) for i in (1, 2, 3)}
    texts = [(i, "\n".join([*a, *passage, *b])) for i, (a, b) in own.items()]
    texts += [(4, None), (5, ""), (6, "\n".join(lines(6)))]
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert {i: got[i].text for i in (1, 4, 5, 6)} == {i: t for i, t in texts if i in (1, 4, 5, 6)}
    assert got[2].key == "k" and got[2].hash == 1 and got[2].place == 2
    for i in (2, 3):
        assert all(line in got[i].text for side in own[i] for line in side)
        assert sum(line in got[i].text for line in passage) <= 6


def test_a_passage_within_one_line_is_cut_from_all_but_the_first(spark):
    rng = random.Random(2)
    passage = " ".join(words(rng, 60))
    own = {i: (words(rng, 40), words(rng, 40)) for i in range(1, 21)}
    texts = [(i, " ".join([*a, passage, *b])) for i, (a, b) in own.items()]
    got = {r.doc_id: r.text.split() for r in remove_repeats(documents(spark, texts)).collect()}
    assert " ".join(got[1]) == texts[0][1]
    for i in range(2, 21):
        assert set(own[i][0] + own[i][1]) <= set(got[i])
        assert len(set(got[i]) & set(passage.split())) <= 30


def test_repeated_rows_and_single_lines_are_left(spark):
    line = "One and the same long line of text that stands in every single document here"
    texts = [(7, f"{line}\nbut then it goes on"), (7, f"{line}\nbut then it goes on"), (8, f"{line}\nand elsewhere not at all")]
    assert sorted(r.text for r in remove_repeats(documents(spark, texts)).collect()) == sorted(t for _, t in texts)


def test_passages_are_cut_from_empty_tables_too(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_questions_are_found_as_they_are_and_with_other_values(spark):
    # Made-up questions; the second differs from its copies only in numbers, a name and a unit.
    plain = "which of the following rivers flows through the most countries before it reaches the sea"
    sum_ = "if good old Martha buys 12 kg of flour and uses 5 kg of it then how much flour has Martha left for her next cake"
    benchmark = spark.createDataFrame([(1, plain), (2, sum_), (3, None), (4, "")], "item_id long, text string")
    other = sum_.replace("Martha", "Robert").replace("12", "30").replace("kg", "pounds").replace(" 5 ", " 7 ")
    mixed = sum_.replace("Martha", "Robert", 1)
    texts = [(1, f"Some words before. {plain} and after"), (2, f"x {other}"), (3, f"x {mixed}"), (4, "which of the following rivers flows"), (5, None), (6, "")]
    texts.append((1, texts[0][1]))
    found = contained_questions(documents(spark, texts), benchmark).collect()
    assert sorted((r.key.doc_id, r.item_id, r.reworded) for r in found) == [(1, 1, False), (2, 2, True)]


def leaks(spark, questions, texts):
    """Share and rewording per document and question; both are numbered from 0."""
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = contained_questions(documents(spark, list(enumerate(texts))), benchmark).collect()
    return {(r.key.doc_id, r.item_id): (r.share, r.reworded) for r in found}


def test_questions_full_of_numbers_are_found(spark):
    # Made-up questions; the second has no window with more words than numbers.
    median = "What is the median of 3, 7, 9, 12, 15, 18, 21, 24 and 30?"
    row = "3, 7, 9, 12, 15, 18, 21, 24, 30, 31?"
    other = "What is the median of 4, 8, 10, 13, 16, 19, 22, 25 and 31?"
    texts = [f"A quiz\n{median} Think.", f"Go on: {row} Think.", f"A quiz. {other}", "Go on: 4, 8, 10, 13, 16, 19, 22, 25, 31, 32? Think."]
    assert leaks(spark, [median, row], texts) == {(0, 0): (1.0, False), (1, 1): (1.0, False), (2, 0): (1.0, True)}


def test_a_long_text_may_hold_a_question_very_often(spark):
    # A made-up question, 700 times in one text of 19,600 words.
    question = " ".join(words(random.Random(4), 28))
    assert leaks(spark, [question], [" ".join([question] * 700), "another text"]) == {(0, 0): (1.0, False)}


def test_short_questions_are_found_within_longer_texts(spark):
    # Made-up questions of six, three and eight words.
    questions = ["What is the capital of France?", "Who wrote Hamlet?", "Which of these two rivers is the longest?"]
    texts = [f"Some quiz\n{questions[0]} I forgot it, as I do not travel.", f"And then, {questions[1]}", questions[0], "What is the capital letter of a name?", questions[2]]
    assert leaks(spark, questions, texts) == {(0, 0): (1.0, False), (1, 1): (1.0, False), (2, 0): (1.0, False), (4, 2): (1.0, False)}


def test_values_may_become_equal_and_lose_punctuation(spark):
    # Made-up questions.
    sum_ = "a farmer has 3 cows and buys 4 more of them so how many cows are there"
    twice = "take 5 apples out of the basket and then put back all but 5."
    texts = [f"x {sum_.replace('3', '5').replace('4', '5')}", f"x {twice[:-1]}"]
    assert leaks(spark, [sum_, twice], texts) == {(0, 0): (1.0, True), (1, 1): (1.0, False)}


def test_questions_of_few_words_are_not_looked_for(spark):
    # Made-up questions.
    questions = ["Why?", "42", "What is it?", "What is the capital of France?"]
    texts = ["This is why 42 people ask what is it?", "They asked: what is the capital of France? Why?"]
    assert leaks(spark, questions, texts) == {(1, 3): (1.0, False)}


def test_a_repeated_window_counts_once(spark):
    # A made-up question and a page that shares only its opening.
    question = "which of the following is true about the moons of planet saturn"
    page = " ".join(f"which of the following is true about the {w}?" for w in ("heart", "lungs", "liver", "brain"))
    assert leaks(spark, [question], [page]) == {}


def shingle_set(text):
    w = (text or "").split()
    n = min(5, len(w))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()


@pytest.mark.parametrize("tile", [256, 7])
def test_links_and_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near, "TILE", tile)
    rng = random.Random(3)
    texts = [None, "", "", "too short", "too short", "alone here"]
    for size in (40, 120, 400):
        base = words(rng, size)
        for edits in [0, 0, *range(1, 13)]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    rows.append(rows[-1])
    got = {r.key.doc_id: r for r in near_duplicates(documents(spark, rows)).collect()}
    sets = {i: frozenset(shingle_set(t)) for i, t in rows}
    linked = {(a, b) for a, b in itertools.permutations(sets, 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    for i in sets:
        assert got[i].n_links == len({sets[b] for a, b in linked if a == i} - {sets[i]})
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            lowest[a] = min(lowest[a], lowest[b])
    assert {i: r.first.doc_id for i, r in got.items()} == lowest


def test_no_rows_have_no_near_duplicates(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (300, 301), (301, 300)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {200 + i: 100 for i in range(50)} | {301: 300}


def test_texts_are_cut_once_to_find_repeated_chunks(spark):
    docs = documents(spark, [(1, "one two three"), (2, "one two three"), (3, "four")])
    found = candidate_chunks(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("Generate ") == 1
    assert found.count() == 2
