"""Toxicity scores on sentences made up for the test, with mild insults."""

import random
import re

import numpy as np
import pytest

from starloom.llm import toxicity

DOCS = "doc_id long, text string, score double, label int"
LABELS = "doc_id long, label int"
INSULTS = ["blockhead", "nitwit", "dunce", "scoundrel"]


def _sentences():
    pick = random.Random(2)
    words = ["".join(pick.choices(["ta", "le", "mo", "ri", "sen", "ga", "pu"], k=pick.randint(1, 4))) for _ in range(700)]
    rows = []
    for doc_id in range(600):
        text, toxic = pick.choices(words, k=pick.randint(10, 60)), doc_id % 5 == 0
        for _ in range(3 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(INSULTS))
        rows.append((doc_id, " ".join(text), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = _sentences()
    odd = ["ta le n i t w i t mo ri", "ta le block.head mo ri", "ta sen duncxe ga, scoundd-rel", "ta le mo ri sen ga", None, "", "12 !?",
           "Nitwit " + "ta le mo " * 150_000]
    docs = [(doc_id, text, 0.0, 1) for doc_id, text, _ in rows] + [(1000 + place, text, 0.0, 1) for place, text in enumerate(odd)]
    docs += [docs[0], docs[0], (None, "ta nitwit", 0.0, 1)]
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows if doc_id % 3] + [(1, None), (None, 1), (2, 0)]
    found = toxicity.score_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(docs)
    return {row.doc_id: row for row in found}


def test_texts_without_a_label_are_told_apart(scored):
    held_out = [(scored[doc_id].score >= 0.5) == toxic for doc_id, _, toxic in _sentences() if doc_id % 3 == 0]
    assert np.mean(held_out) > 0.97


def test_spaced_and_misspelled_insults_count(scored):
    assert [scored[1000 + place].score >= 0.5 for place in range(8)] == [True, True, True, False, False, False, False, False]
    assert scored[1002].insults == 2 and scored[1007].insults == 1


def test_scores_stay_whole_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text", 0.0, 1)], DOCS)
    for labels in ([], [(1, 1)]):
        assert [row.score for row in toxicity.score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()] == [0.0]
    assert toxicity.score_toxicity(docs.limit(0), spark.createDataFrame([(1, 1), (2, 0)], LABELS)).count() == 0


def test_subsequences_stay_within_words():
    text = "abc de, f g hij"
    data = np.frombuffer(text.encode(), np.uint8)
    spelling = toxicity.spell(data, np.array([0, len(data)]))
    assert toxicity._ALPHABET[spelling.letters].tobytes() == b"_abc_de_fg_hij_"
    written = "_abc_de_fg_hij_"
    for (first, second), (kept, codes, _) in zip(toxicity.STEPS, toxicity._subsequences(spelling)):
        for start in range(len(codes)):
            inside = not re.search("_", written[start + 1 : start + first + second])
            assert kept[start] == inside
