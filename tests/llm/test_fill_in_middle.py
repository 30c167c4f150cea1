"""Texts rearranged to fill in their middle, against a version that splits them into units."""

import hashlib
import random
import re

import numpy as np

from starloom.llm.fill_in_middle import fill_in_middle, find_units, restored_text

SCHEMA = "doc_id long, text string, n long, form string"


def _texts():
    pick = random.Random(5)
    made = ["".join(pick.choices("abYZ@[`{ \n0é漢🙂<P>", k=pick.randint(0, 60))) for _ in range(300)]
    return [None, "", "a", "é", "🙂", "abcdefgh", "abcdefghi", " " * 16, "has <M> in it", "word and é " * 120_000, *made]


def test_units_end_where_a_pattern_ends_them():
    for text in _texts():
        data = np.frombuffer((text or "").encode(), np.uint8)
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        found = find_units(data)
        assert len(found) == len(units)
        for count in {0, 1, len(units) // 2, len(units) - 1, len(units)} - {-1}:
            if count <= len(units):
                assert found.length(count) == len("".join(units[:count]).encode())


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, keeps, turns = (int(digest[start : start + 8], 16) for start in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or keeps % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if turns % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_rebuilt(spark):
    # Repeated rows and a null doc_id too; n and form are columns of the input with other meanings.
    rows = [*enumerate(_texts()), (3, "é"), (3, "é"), (None, "no id")]
    made = fill_in_middle(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA))
    found = made.withColumn("restored", restored_text()).collect()
    key = lambda row: tuple("" if value is None else str(value) for value in row)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.restored) for r in found), key=key) == sorted(
        ((doc_id, *_expected(doc_id, text), text or "") for doc_id, text in rows), key=key)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
