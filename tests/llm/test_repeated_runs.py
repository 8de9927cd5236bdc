"""Runs of repeated words against a search of all periods and starts."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm.repeated_runs import collapse_runs, find_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Tries every period and keeps the longest stretches whose smallest period it is."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = end - period + 1
    # A multiple of a run's period gives the same stretch, found before with the period itself.
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda run: (run[0], run[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=9))
def test_runs_equal_a_search_of_all_periods(parts):
    words = [word for part, times in parts for word in part * times]
    assert find_runs(np.array(words, dtype=np.int64)) == every_run(words)


def test_long_periods_and_long_texts():
    rng = random.Random(1)
    part = [rng.randrange(1000) for _ in range(500)]
    words = [rng.randrange(1000) for _ in range(3000)] + part * 5 + part[:70] + [7] * 900 + part + part
    assert find_runs(np.array(words)) == every_run(words)


def test_texts_lose_all_but_the_first_period(spark):
    rows = [(1, "so  no no\tno no no\nno yes", 0), (2, None, 0), (3, "", 0), (4, "a b " * 4 + "a é é é", 0),
            (5, "no " * 5, 0), (6, "x" * 100_000 + " y" * 50_000, 0), (6, "no " * 5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert found == [(1, [(1, 6, 1)], "so no yes"), (2, [], ""), (3, [], ""), (4, [(0, 9, 2)], "a b é é é"),
                     (5, [], "no no no no no"), (6, [], "no no no no no"), (6, [(1, 50_000, 1)], "x" * 100_000 + " y")]
    assert collapse_runs(docs.limit(0)).collect() == []
