"""Line removal and archives against plain Python, on random made-up rows with nulls and repeats."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import defaultdict

from ledgerstar.llm.line_dedup import remove_widespread_lines
from ledgerstar.llm.shared import new_folder
from ledgerstar.llm.warc import read_archives, write_archives


def test_widespread_lines_equal_counting_sites(spark):
    rng = random.Random(11)
    lines = ["", " ", *(f"{case} {i}" for i in range(25) for case in ("Line", "line", " LINE"))]
    rows = [(i, None if i % 17 == 0 else "\n".join(rng.choices(lines, k=rng.randrange(7))),
             None if i % 13 == 0 else f"s{min(rng.randrange(12), rng.randrange(12))}") for i in range(150)]
    sites, first = defaultdict(set), {}
    for doc_id, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None:
                sites[line.strip(" ").lower()].add(site)
                first.setdefault(line.strip(" ").lower(), doc_id)

    def kept(doc_id: int, line: str) -> bool:
        key = line.strip(" ").lower()
        return not key or len(sites[key]) < 9 or first[key] == doc_id

    expected = {doc_id: text if text is None else "\n".join(line for line in text.split("\n") if kept(doc_id, line))
                for doc_id, text, _ in rows}
    assert any(len(found) < 9 for found in sites.values()) and any(len(found) >= 9 for found in sites.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in remove_widespread_lines(docs, min_sites=9).collect()} == expected
    assert remove_widespread_lines(docs.limit(0)).collect() == []


def test_archived_copies_refer_to_the_last_page(spark):
    rng = random.Random(12)
    rows = [(i, f"http://made.up/{i}", rng.choice([None, "", "é", *(f"<p>{n}" * n for n in range(40))]))
            for i in rng.sample(range(1000), 120)]
    last = defaultdict(int)
    for page_id, _, html in rows:
        last[html or ""] = max(last[html or ""], page_id)
    expected = set()
    for page_id, _, html in rows:
        payload, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add((page_id, len(payload), digest, *(("response", None) if original == page_id
                                                       else ("revisit", original))))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(pages, new_folder(spark, "warc"))).drop("payload").collect()
    assert len(found) == len(rows) and {tuple(row) for row in found} == expected
