"""Exact copies against a plain grouping of all rows, with repeated rows and hot texts."""

from __future__ import annotations

import hashlib
import random
from string import ascii_lowercase, ascii_uppercase

import pytest

from ledgerstar.llm import exact_copies
from ledgerstar.llm.exact_copies import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, keep_id string, row int"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@pytest.fixture(scope="module")
def rows():
    """A third of all rows has one text; others are null, empty, accented, long, or repeat an id."""
    rng = random.Random(5)
    texts = ["Hot TEXT"] * 300 + ["hot text"] * 50 + [f"text {rng.randrange(200)}" for _ in range(500)]
    texts += [None, "", "É İ ß", "é İ ß", "É i̇ ß", "x" * 200_000, "X" * 200_000, " ", "hot text "]
    rng.shuffle(texts)
    made = [(i, text, "clash", i) for i, text in enumerate(texts)]
    return made + [made[3], made[3], (7, "another text for id 7", "clash", 0), (None, "hot text", "clash", 1)]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(-1 if doc_id is None else doc_id)
    return groups


@pytest.mark.parametrize("frequent", [1000, 1])
def test_marks_equal_a_plain_grouping(spark, rows, frequent, monkeypatch):
    monkeypatch.setattr(exact_copies, "FREQUENT", frequent)
    marked = mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    groups = expected(rows)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    assert len(marked) == len(rows)
    for row in marked:
        ids = by_digest[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(ids), len(ids))
        assert row.doc_id == row.keep_id or not row.kept
    assert sorted(r.text_sha256 for r in marked if r.kept) == sorted(by_digest)


def test_one_row_of_each_text_stays_whole(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    groups = expected(rows)
    found = sorted(((r.text or "").translate(LOWER), r.doc_id) for r in kept.collect())
    assert found == sorted((text, max(ids)) for text, ids in groups.items())


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).collect() == [] and drop_copies(none).collect() == []
