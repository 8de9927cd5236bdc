"""Operations on documents and pages against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ledgerstar.llm.components import connected_components
from ledgerstar.llm.decontaminate import benchmark_matches
from ledgerstar.llm.html_text import main_text
from ledgerstar.llm.line_dedup import remove_widespread_lines
from ledgerstar.llm.packing import best_fit, pack_sequences
from ledgerstar.llm.personal_data import labeler_reliability, personal_spans, train_classifier
from ledgerstar.llm.quality import fit_quality_model, quality_score
from ledgerstar.llm.shared import new_folder
from ledgerstar.llm.simhash import agreement_masks, link_within, near_duplicates, simhash
from ledgerstar.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from ledgerstar.llm.tokens import TextEncoder
from ledgerstar.llm.version_sketch import (PIECE, compare_with_edited, differences_of_fingerprints, differing_digests,
                                          fingerprint)
from ledgerstar.llm.warc import read_archives, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma".split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a null, an empty one, a very long word and a clashing extra column."""
    texts = [prose(1), prose(1), prose(2) + "\n" + prose(3), None, "", "x" * 50_000, prose(4, 6000)]
    rows = [(i, text, f"site{i % 3}", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


def test_encoder_equals_whole_text_encoding():
    encoder = TextEncoder(TOKENIZER)
    for text in ("Ab, c.\n\td<|endoftext|>e", "I'll  été é ΑΣ ΑΣ. 5km² \x1c日本 Å", "", " \n", prose(5)):
        assert encoder.encode(text) == encoder._ids(text)


def test_encoder_equals_whole_text_encoding_of_odd_letters():
    # Letters whose case folds to several, marks of their own, and marks after other marks.
    letters = "abAB İIıßẞéÉÜŸǅΣσ\u0323\u0301\u0307.,;:!?()|\"'-_ \n\t01²½日本한ーªﬁŉ"
    encoder, rng = TextEncoder(TOKENIZER), random.Random(1)
    for text in ("BİLGİ.", *("".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(20_000))):
        assert encoder.encode(text) == encoder._ids(text), ascii(text)


def test_lines_on_many_sites_stay_in_the_first_document_only(spark):
    rows = [(i, f"Menu\nown {i}\n\nlocal", f"s{i}" if i < 6 else "s1") for i in range(8)]
    rows += [(8, None, "s1"), (9, "", None), (10, "Only once", None)]
    rows = [(i, (t or "").replace("local", "local" if i % 4 == 1 else f"l{i}") if t else t, s) for i, t, s in rows]
    result = {r.doc_id: r.text for r in remove_widespread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=6).collect()}
    assert result[0] == "Menu\nown 0\n\nl0"
    assert result[5] == "own 5\n\nlocal"
    assert result[8] is None and result[9] == "" and result[10] == "Only once"


def test_lines_on_five_sites_are_widespread(spark):
    rows = [(i, f"Own {i}\nOn five sites" + "\nOn four sites" * (i < 4), f"s{i}") for i in range(5)]
    result = remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in result.collect()} == {
        0: rows[0][1], **{i: f"Own {i}\nOn four sites" for i in range(1, 4)}, 4: "Own 4"}


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="sidebar"><p>Other, things, here</p></div><article><h1>Head &amp; tail</h1><p>One,&nbsp; two
    <b>th</b>ree<br>four<p>Five</article><div id=comments><p>First, comment, of, many</p></div>
    <footer>&copy; us</footer>"""
    assert main_text(page) == "Head & tail One, two three four Five"
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("plain text") == "plain text"


def test_wrappers_named_like_furniture_keep_the_article():
    text = "<p>One, two, three</p><p>Four, five</p>"
    for wrapper in ('div class="content-with-sidebar"', 'div id="page" class="header-fixed"', 'div class="nav-open"',
                    'form action="/"', 'section class="sidebar"'):
        tag = wrapper.split()[0]
        for inner in (text, f"<article>{text}</article>"):
            page = f'<body><{wrapper}>{inner}<div class="ad"><p>Buy, now</p></div></{tag}><footer>us</footer></body>'
            assert main_text(page) == "One, two, three Four, five"
    comments = "<div id=comments>" + "<p>Yes, no, well, maybe</p>" * 5 + "</div>"
    for page in (comments, "<div id=comments><article><p>Yes</p></article></div>"):
        assert main_text(f"<div>{text}</div>{page}") == "One, two, three Four, five"


def test_article_text_that_looks_like_furniture_is_kept():
    cases = {
        '<p title="the hidden valley">Valley</p>': "Valley", '<div class="flex hidden md:block">Box</div>': "Box",
        '<h2 id="related-work">Related work</h2>': "Related work", '<h2 id="comments">Comments</h2>': "Comments",
        '<section id="navigation"><h2>Navigation</h2><p>By the stars.</p></section>': "Navigation By the stars.",
        "<p>See <a href=/x title=it's>link</a> now.</p><p>We don't know.</p>": "See link now. We don't know.",
        "<header><h1>Headline</h1></header>": "Headline", "<p>The <label>word</label> here</p>": "The word here",
        "<p>wo<script>a</script>rd Hello<svg></svg>, world</p>": "word Hello, world",
        '<p hidden>a</p><p style="display: none">b</p>': "", '<section id="comments"><p>No, yes</p></section>': "",
        '<section id="related"><a href=1>Other story</a> <a href=2>More</a></section>': ""}
    for inside, text in cases.items():
        page = f"<nav>Home</nav><article><p>One, two, three.</p>{inside}<p>Four, five.</p></article><footer>us</footer>"
        assert main_text(page) == " ".join(f"One, two, three. {text} Four, five.".split())


def test_deeply_nested_pages_take_no_time():
    start = time.perf_counter()
    for part in ("<div>", "<div>a", '<div class="ad">a', "<p>x<div>y", "<ul><li>x", "<b>x"):
        main_text(part * 10_000)
    assert time.perf_counter() - start < 10


def test_short_parts_of_an_article_are_kept():
    long = "<p>One, two, three, four, five, six</p>" * 10
    for tag in ("article", "main"):
        page = f"<{tag}><div><h1>Title</h1></div><div>{long}</div><div><p>The end</p></div></{tag}>"
        assert main_text(page) == " ".join(["Title", *["One, two, three, four, five, six"] * 10, "The end"])


def test_best_fit_keeps_every_capacity():
    lengths = np.sort(np.random.default_rng(0).integers(1, 101, 400))[::-1]
    for rule in ("norm", "dot"):
        sequence, offset = best_fit(lengths, 100, 3, 10_000, rule)
        for number in np.unique(sequence):
            own = lengths[sequence == number]
            assert own.sum() <= 100 and len(own) <= 3
            starts = np.sort(offset[sequence == number])
            assert starts[0] == 0 and set(starts[1:]) <= set(np.cumsum(own[np.argsort(offset[sequence == number])]))


def test_packing_loses_no_token(docs):
    rows = pack_sequences(docs, TOKENIZER, max_tokens=512).orderBy("doc_id", "piece").collect()
    encoder = TextEncoder(TOKENIZER)
    for doc in docs.collect():
        joined = b"".join(bytes(r.token_ids) for r in rows if r.doc_id == doc.doc_id)
        assert joined == encoder.encode(doc.text) + b"\0\0\0\0"
    assert max(r.offset + r.length for r in rows) <= 512


def test_simhash_groups_equal_brute_force(spark, docs):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, prints[:60] ^ np.uint64(0b111), prints[:20] ^ np.uint64(0b111111)]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    expected = np.arange(len(prints))
    for _ in prints:
        expected = np.where(near, expected, len(prints)).min(1)
    assert (link_within(prints, 3) == expected).all()
    for count in (10, 10**7, 10**10):
        masks = np.array(agreement_masks(count, 3), dtype=np.uint64)
        a, b = np.nonzero(near)
        assert (((prints[a] ^ prints[b])[:, None] & masks) == 0).any(1).all()
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert rows[1].component_id == 0 and rows[4].component_id == 3 and rows[3].fingerprint == "0" * 16
    assert int(rows[0].fingerprint, 16) == simhash(prose(1).upper().encode(), 3)


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_reworded_questions_are_found(spark):
    question = "On a day Ann drove 30 km to town and back again, then Ann rested for 2 hours before the dinner"
    changed = question.replace("Ann", "Bob").replace("30", "45").replace("km", "miles")
    mixed = question.replace("Ann drove", "Bob drove").replace("Ann rested", "Eve rested")
    texts = [f"so it was. {question} and more", f"well. {changed}", mixed, prose(9), None, ""]
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame([(7, question), (8, "too short"), (9, None)],
                                                    "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(0, 7, False), (1, 7, True)}


def matches(spark, items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    """(text, item) for every item found in a text."""
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_names_at_sentence_starts_are_slots(spark):
    items = ["Ann has 5 apples. Ann gives Bob 2 apples. How many apples does Ann have left?",
             "Ann ran 5 km today", "What is the longest river here?"]
    texts = [items[0].replace("Ann", "Eve"), "Bob ran 7 miles today", "Some Rivers " + items[2],
             "he asked what is the longest river here?"]
    assert matches(spark, items, texts) == {(0, 0), (1, 1), (2, 2), (3, 2)}


def test_one_odd_value_costs_only_its_windows(spark):
    copied = f"{prose(20, 30)} 5 {prose(21, 30)} Ann {prose(22, 30)} 5 {prose(23, 30)} Ann {prose(24, 30)}"
    sums = "Tom has 5 apples and 5 pears in the basket and eats none of them"
    texts = [copied.replace("5", "6", 1), copied.replace("Ann", "Eve", 1), sums.replace("5", "3", 1).replace("5", "7")]
    assert matches(spark, [copied, sums], texts) == {(0, 0), (1, 0), (2, 1)}


def test_tables_of_numbers_match_only_with_their_values(spark):
    rng = random.Random(6)
    table = [str(rng.randrange(1000)) for _ in range(40)]
    texts = [" ".join(str(rng.randrange(1000)) for _ in range(100_000)), "so " + " ".join(table)]
    assert matches(spark, [" ".join(table)] * 20, texts) == {(1, i) for i in range(20)}


def test_spelt_and_joined_numbers_and_long_names_are_slots(spark):
    item = "the train to town takes three hours when Ann drives it for 30km and stops there to rest a bit more"
    texts = [item.replace("three", "seven"), item.replace("30km", "45 miles"), item.replace("Ann", "Mary Smith"),
             item.replace("three", "twenty two").replace("30km", "nine-mile")]
    assert matches(spark, [item], texts) == {(0, 0), (1, 0), (2, 0), (3, 0)}


def test_personal_data_base_spans(spark):
    # All addresses and numbers are made up for the test.
    text = "é mail a.b@x.org, call +1 (555) 010-9999; 10.0.0.300 10.0.0.3; card 4111 1111 1111 1111."
    rows = personal_spans(spark.createDataFrame([(1, text), (2, None), (3, "a" * 99_999)], "doc_id long, text string"))
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.base] for r in rows.collect()}
    assert found == {1: [("email", "a.b@x.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.3"),
                         ("card", "4111 1111 1111 1111")], 2: [], 3: []}


def test_many_personal_spans_in_one_text(spark):
    # Made-up addresses, more than a block of them, with loose forms among them.
    parts = [f"u{i}@x.org" if i % 3 else f"u{i} [at] x [dot] org" for i in range(6000)]
    text = ", ".join(parts)
    start = time.perf_counter()
    row = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.perf_counter() - start < 60
    assert [text[s.start:s.end] for s in row.spans if s.base] == [part for part in parts if "@" in part]
    assert {text[s.start:s.end] for s in row.spans if not s.base} <= {part for part in parts if "[at]" in part}


def test_votes_and_classifier_agree_with_planted_truth():
    rng = np.random.default_rng(7)
    truth = rng.random(4000) < 0.4
    right = np.array([0.95, 0.9, 0.8, 0.55])  # how often each labeler tells the truth
    votes = np.where(rng.random((4000, 4)) < right, truth[:, None], ~truth[:, None]).astype(float)
    votes[rng.random((4000, 4)) < 0.2] = np.nan
    patterns, place, counts = np.unique(np.nan_to_num(votes, nan=-1), axis=0, return_inverse=True, return_counts=True)
    patterns[patterns < 0] = np.nan
    likely, says_yes = labeler_reliability(patterns, counts.astype(float))
    assert ((likely[place.ravel()] > 0.5) == truth).mean() > 0.93
    assert np.abs(says_yes[1] - right).max() < 0.08 and np.abs(1 - says_yes[0] - right).max() < 0.08
    facts = np.column_stack([patterns == 1, patterns == 0]).astype(float)
    weights = train_classifier(facts, likely, counts.astype(float))
    chosen = np.column_stack([facts, np.ones(len(facts))]) @ weights > 0
    assert (chosen[place.ravel()] == truth).mean() > 0.93


def test_a_piece_over_the_attention_limit_is_alone():
    lengths = np.array([90, 80, 30, 20, 20, 10, 5, 5, 5])
    sequence, _ = best_fit(lengths, 100, 3, 70 ** 2)
    own = [lengths[sequence == number].tolist() for number in np.unique(sequence)]
    assert [90] in own and [80] in own
    assert all(len(part) <= 3 and (len(part) == 1 or sum(n * n for n in part) <= 4900) for part in own)


def test_token_files_round_trip(spark, docs):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for bits in (False, True):
        assert (from_planes(to_planes(ids, bits), len(ids), bits) == ids).all()
    files = write_token_files(docs, TOKENIZER, new_folder(spark, "ids"), 2, bits=True)
    encoder, start = TextEncoder(TOKENIZER), 0
    read = {r.doc_id: r for r in read_token_files(files).collect()}
    for doc in docs.orderBy("doc_id").collect():
        assert bytes(read[doc.doc_id].token_ids) == encoder.encode(doc.text) + b"\2\0\0\0"
        assert read[doc.doc_id].start == start
        start += len(read[doc.doc_id].token_ids) // 4


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>é"), (2, None, "<p>é"), (3, "http://b/ c", None), (4, "x", "")],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in read_archives(write_archives(pages, new_folder(spark, "warc"))).collect()}
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload_bytes) for i in range(1, 5)] == [
        ("revisit", 2, 5), ("response", None, 5), ("revisit", 4, 0), ("response", None, 0)]
    assert bytes(rows[2].payload) == "<p>é".encode()


def test_differences_are_recovered_whole(spark):
    rng = np.random.default_rng(2)
    sets = [(i, *(np.unique(rng.integers(-2**31, 2**31, n)).tolist() for n in (a, b))) for i, (a, b) in
            enumerate(((0, 1), (5, 5), (200, 3), (90, 100)))]
    pairs = spark.createDataFrame([(i, a, b + a[:len(a) // 2]) for i, a, b in sets],
                                  "pair int, left array<int>, right array<int>")
    found = {r.pair: (set(r.only_left), set(r.only_right)) for r in differing_digests(pairs).collect()}
    assert found == {i: (set(a[len(a) // 2:]), set(b)) for i, a, b in sets}


def test_fingerprints_tell_a_few_differences(spark):
    common = list(range(1000, 1300))
    changes = [([], []), ([7], []), ([7], [8]), ([-5, 6], [9]), (list(range(40)), list(range(50, 90)))]
    pairs = spark.createDataFrame([(i, common + a, common + b) for i, (a, b) in enumerate(changes)],
                                  "pair int, left array<int>, right array<int>")
    told = {r.pair: r.told for r in pairs.select("pair", differences_of_fingerprints(
        fingerprint(F.col("left")), fingerprint(F.col("right"))).alias("told")).collect()}
    assert told.pop(4) is None
    for i, found in told.items():
        left, right = changes[i]
        assert sorted(map(tuple, found)) == sorted([(d, 1) for d in left] + [(d, -1) for d in right])


def test_likeness_equals_shared_pieces(spark):
    texts = ["\n".join(prose(100 * i + line, 25) for line in range(i)) for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = [set(regex.findall(PIECE, text)) for text in texts]
    for row in compare_with_edited(docs).collect():
        i, text, following = row.doc_id, texts[row.doc_id], texts[row.doc_id - 1]
        cut = len(text) // 3
        edited = set(regex.findall(PIECE, text[:len(text) - cut] + following[:cut]))
        for near, other in ((row.near_edited, edited), (row.near_next, pieces[i - 1])):
            both = len(pieces[i]) + len(other)
            assert near == pytest.approx(1 - len(pieces[i] ^ other) / both if both else 1)


def test_edited_versions(docs):
    rows = {r.doc_id: r for r in compare_with_edited(docs).collect()}
    texts = [r.text or "" for r in docs.orderBy(F.desc("doc_id")).collect()]
    for i, text in enumerate(texts):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert rows[len(texts) - 1 - i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[1].near_next == 1 and rows[6].near_edited > rows[6].near_next


def test_quality_on_held_out_documents(spark):
    rows = [(i, prose(i) if i % 3 else re.sub(" ", "!! ", prose(i).upper()), int(i % 3 > 0)) for i in range(120)]
    table = spark.createDataFrame([*rows, (998, None, None), (999, "", None)], "doc_id long, text string, quality int")
    model = fit_quality_model(table, table.where("doc_id < 60").select("doc_id", "quality"), dimensions=8, neighbours=5)
    scored = table.withColumn("score", quality_score(table, model)).where("doc_id >= 60").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored if r.quality is not None)
    assert all(0 <= r.score <= 1 for r in scored)
