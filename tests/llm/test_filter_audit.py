"""Filters in every order, against a version that runs them one after another."""

import re
from itertools import permutations

from starloom.llm.filter_audit import audit_filters, judge_texts

DOCS = "doc_id long, text string, lang string, part string, filter string"
LABELS = "doc_id long, quality int, toxic int"


def _failed(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id > first[text]}
    return {name for name, failed in found.items() if failed}


def _expected(rows, labels):
    first, results = {}, {}
    texts = [(float("inf") if doc_id is None else doc_id, text or "", lang or "") for doc_id, text, lang in rows]
    for doc_id, text, _ in texts:
        first[text] = min(doc_id, first.get(text, doc_id))
    judged = [(lang, _failed(doc_id, text, first), labels.get(doc_id, (None, None))) for doc_id, text, lang in texts]
    for part in {lang for lang, _, _ in judged}:
        members = [document for document in judged if document[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        steps = {}
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, start=1):
                gone = [document for document in left if name in document[1]]
                left = [document for document in left if name not in document[1]]
                total[name] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(name in failed for _, failed, _ in members) - len(gone),
                    sum(failed == {name} for _, failed, _ in members),
                    sum(marks[0] == 1 for _, _, marks in gone), sum(marks[1] == 1 for _, _, marks in gone))
        results |= {(part, *key): (*counts, total[key[0][key[1] - 1]]) for key, counts in steps.items()}
    return results


def test_every_order_equals_filtering_step_by_step(spark):
    long_text = " ".join(f"word{number}" for number in range(120))
    rows = [
        (1, long_text, "en"), (2, long_text, "en"), (3, long_text, "de"), (4, "short", "en"), (5, "SHORT & LOUD", "en"),
        (6, "again " * 150, "en"), (7, "again " * 150, None), (8, None, "de"), (9, "", "de"), (9, "", "de"), (None, "short", "fr"),
        (None, "short", "fr"), (10, "A|B " * 200_000, "en"), (11, long_text + " more", "xx"), (2, "another row\x0b* of two", "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (5, 1, None), (None, 1, 1), (6, 0, 0), (6, 1, 0)]
    documents, failures = judge_texts(
        spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS), spark.createDataFrame(labels, LABELS))
    found = {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in audit_filters(documents, failures).collect()}
    assert found == _expected(rows, {1: (1, 0), 2: (1, 1), 4: (0, 1), 5: (1, 1), 6: (1, 0)})


def test_empty_tables(spark):
    empty = judge_texts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_filters(*empty).count() == 0


def test_tables_with_rows_per_document_are_not_broadcast(spark):
    documents = spark.createDataFrame([(1, "en", True, False)], "document long, part string, good boolean, toxic boolean")
    failures = spark.createDataFrame([(1, "A"), (1, "B")], "document long, filter string")
    plan = audit_filters(documents, failures)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [document#" in line]
    assert len(joins) >= 2 and all("SortMergeJoin" in line for line in joins)
