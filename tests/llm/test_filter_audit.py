"""Filter interactions against filters applied one after the other, on made-up rows."""

import re
from itertools import permutations

import pytest

from staylake.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, failed string, docs int, quality int"
PROSE = " ".join(f"w{i}" for i in range(250))


@pytest.fixture(scope="module")
def documents():
    """Texts that fail every mix of filters, with missing values, a shared text and a repeated row."""
    texts = [PROSE, PROSE, PROSE + " #", PROSE.upper(), "w " * 300, "W " * 300, "W| " * 300, "few words", "few words",
             "", None, " \t\n", "few $ words", "É Ü ü", "x" * 100_000, PROSE + " #"]
    rows = [(i, t, [None, "", "web", "books"][i % 4], "clash", 1, None) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[1], (None, PROSE, "web", None, None, None), (None, None, None, None, None, None)]


def brute_force(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    judged = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        marks = [any(d == doc_id is not None and row[at] == 1 for d, *row in labels) for at in (0, 1)]
        judged.append((source or "", {f for f, bad in fails.items() if bad}, *marks))
    found = {}
    for part in {j[0] for j in judged}:
        for order in permutations("ABCDE"):
            left = own = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in j[1] for j in own) - len(gone), sum(j[1] == {f} for j in own),
                    sum(j[2] for j in gone), sum(j[3] for j in gone))
    return found


def test_every_order_equals_filters_applied_in_turn(spark, documents):
    # One document has two labels that disagree; one label belongs to no document.
    labels = [(0, 1, 0), (2, 1, 1), (4, 0, 1), (7, 1, None), (8, 0, 0), (8, 1, 0), (99, 1, 1), (None, 1, 1)]
    got = filter_audit.audit_text_filters(
        spark.createDataFrame(documents, SCHEMA).repartition(3),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = brute_force(documents, labels)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == expected
    assert len(got) == len(expected)
    removed = {}
    for r in got:
        key = r.part, r.filter_order[r.step - 1]
        removed[key] = removed.get(key, 0) + r.removed
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)


def test_intervals_cover_every_order_once():
    orders = ["".join(p) for p in permutations("ABCD")]
    for failed in ("A", "BD", "ACD", "ABCD"):
        steps = {}
        for step, first, last in filter_audit.removal_intervals("ABCD", failed):
            for rank in range(first, last):
                assert rank not in steps
                steps[rank] = step
        assert steps == {i: min(o.index(f) for f in failed) + 1 for i, o in enumerate(orders)}
    assert not list(filter_audit.removal_intervals("ABCD", ""))


def test_no_documents_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_text_filters(nothing, labels).count() == 0
