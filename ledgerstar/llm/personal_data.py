"""Finding personal data by letting several weak labelers vote.

Strict patterns give the base spans, which always count.  Looser patterns give
further candidates: numbers that run into others, addresses spelt out.  Four
labelers look at every candidate: its form, a gazetteer of known endings and
prefixes, cue words before it, and what touches it.  Expectation-maximisation
finds how far each labeler can be trusted, without any labelled data, and a
classifier trained on the resulting probabilities decides which candidates are
added.

Only counts of vote patterns leave the cluster, at most a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared import stored

KINDS = ("email", "ip", "card", "phone")
# A match begins where its first run of characters does, or where the last match ended; saying so
# keeps the search linear in very long words.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]{0,63}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++"
             r" ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z]{2,12}\b",
    "ip": r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
# An address spelt out, as it may be written.
SPELT_AT = ("(at)", "[at]", "(AT)", "[AT]")
# Common mail domain endings, public address beginnings, card issuer prefixes and national dialling forms.
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|ch|at|pl)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|paid)\b",
    "phone": r"(?i)\b(?:tel|phone|call|fax|mobile|cell|contact|whatsapp)\b",
}
CONTEXT = 40
BLOCK = 256
LABELERS = ("form", "gazetteer", "cue", "edge")
SHAPES = ("separated", "long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values, so that no step copies or searches a long one."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                       lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its start in code points, its value and the text before it."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    match = "struct<start:int,value:string,before:string>"

    def state(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        found = F.struct(begin.alias("start"), piece["value"].alias("value"),
                         F.right(piece["gap"], F.lit(CONTEXT)).alias("before")).cast(match)
        return F.when(piece["value"].isNull(), state).otherwise(
            F.struct((begin + F.length(piece["value"])).alias("at"),
                     F.array_append(state["found"], found).alias("found")))

    def block_step(done: Column, block: Column) -> Column:
        read = F.aggregate(block, state(done["at"], match), step)
        return _once(read, lambda r: F.struct(r["at"].alias("at"),
                                              F.array_append(done["found"], r["found"]).alias("found")))

    return _once(pieces, lambda pieces: F.aggregate(
        _in_blocks(pieces), state(F.lit(0), f"array<{match}>"), block_step, lambda done: F.flatten(done["found"])))


def _apart(maybe: Column, sure: Column) -> Column:
    """The spans of ``maybe`` that overlap none of ``sure``."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    blocks = F.transform(_in_blocks(F.array_sort(sure)), lambda spans: F.struct(
        F.array_min(F.transform(spans, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("spans")))
    return _once(blocks, lambda blocks: F.filter(maybe, lambda m: ~F.exists(
        blocks, lambda block: overlap(block, m) & F.exists(block["spans"], lambda s: overlap(s, m)))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern passes its kind's check."""
    digits = _digits(value)
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, match: Column) -> list[Column]:
    """1 for personal data, 0 against, null for no opinion, in the order of ``LABELERS``."""
    value, before = match["value"], match["before"]
    cue = F.when(before.rlike(CUES[kind]), 1)
    edge = F.when(before.rlike(r"[\w=/#.-]$"), 0).otherwise(1)
    gazetteer = F.when(value.rlike(GAZETTEER[kind]), 1).otherwise(0)
    return [F.when(_valid(kind, value), 1).otherwise(0), gazetteer, cue, edge]


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with an array ``spans`` of base spans and candidates, instead of text.

    A span has kind, start, end (exclusive, in code points), base, the votes
    and two facts on its shape.  Candidates that overlap a base span are left
    out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    span = ("struct<start:int,rank:int,kind:string,end:int,base:boolean,form:int,gazetteer:int,cue:int,"
            "edge:int,separated:int,long:int>")

    def spans(rank: int, kind: str, pattern: str, base: bool) -> Column:
        found = _matches(F.col("text"), pattern)
        if base:
            found = F.filter(found, lambda m: _valid(kind, m["value"]))
        made = F.transform(found, lambda m: F.struct(
            m["start"], F.lit(rank), F.lit(kind), m["start"] + F.length(m["value"]), F.lit(base),
            *_votes(kind, m), m["value"].rlike("[ ()-]").cast("int"),
            (F.length(m["value"]) > 16).cast("int")).cast(span))
        possible = F.col("digits") if kind != "email" else F.col("at") if base else F.col("spelt")
        return F.when(possible, made).otherwise(F.array().cast(f"array<{span}>"))

    sure, maybe = ([spans(rank, kind, patterns[kind], base) for rank, kind in enumerate(KINDS)]
                   for patterns, base in ((STRICT, True), (LOOSE, False)))
    # Most texts lack the characters that a kind needs, which is quickly seen.
    spelt = reduce(Column.__or__, [F.contains(F.col("text"), F.lit(form)) for form in SPELT_AT])
    marked = docs.select("doc_id", text.alias("text")).select(
        "*", F.contains(F.col("text"), F.lit("@")).alias("at"), spelt.alias("spelt"),
        F.col("text").rlike("[0-9]").alias("digits"))
    found = marked.select(
        "doc_id", F.flatten(F.array(*sure)).alias("sure"), F.flatten(F.array(*maybe)).alias("maybe"))
    none = (F.size("sure") == 0) | (F.size("maybe") == 0)
    apart = F.when(none, F.col("maybe")).otherwise(_once(F.col("sure"), lambda sure: _apart(F.col("maybe"), sure)))
    return found.select("doc_id", F.array_sort(F.concat("sure", apart)).alias("spans"))


def labeler_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (1, 0 or nan) that occur ``counts`` times.

    Returns each pattern's probability of being personal data, and for both
    truths each labeler's chance of voting 1.  It starts from the mean vote.
    """
    cast, given = ~np.isnan(votes), np.nan_to_num(votes)
    truth = (given.sum(1) + 1) / (cast.sum(1) + 2)
    says_yes = np.full((2, votes.shape[1]), 0.5)
    for _ in range(rounds):
        for side, weight in enumerate((counts * (1 - truth), counts * truth)):
            says_yes[side] = (weight @ (given * cast) + 1) / (weight @ cast + 2)
        prior = (counts @ truth + 1) / (counts.sum() + 2)
        log = [np.log(p) + (cast * np.where(given > 0, np.log(yes), np.log(1 - yes))).sum(1)
               for p, yes in ((1 - prior, says_yes[0]), (prior, says_yes[1]))]
        truth = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return truth, says_yes


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray,
                     steps: int = 500) -> np.ndarray:
    """Logistic regression on probable labels; the last weight is the constant."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        expected = 1 / (1 + np.exp(-inputs @ weights))
        weights += 2.0 * (inputs.T @ (counts * (truth - expected)) / counts.sum() - 1e-3 * weights)
    return weights


def _features(kind: Column, span: Column) -> list[Column]:
    """What the classifier sees: kind, votes for and against, and shape, as 0 or 1."""
    facts = [kind == name for name in KINDS]
    facts += [span[name].eqNullSafe(vote) for name in LABELERS for vote in (1, 0)]
    facts += [span[name] == 1 for name in SHAPES]
    return [fact.cast("int") for fact in facts]


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``: all base spans and the candidates found likely.

    Spans are ordered by start, then kind.  Null and empty texts have none;
    repeated rows give repeated results.
    """
    found = stored(find_spans(docs), "spans")
    patterns = (found.select(F.explode("spans").alias("span"))
                .groupBy(*[F.col("span")[name].alias(name) for name in ("kind", *LABELERS, *SHAPES)])
                .count().collect())
    likely = F.lit(False)
    if patterns:
        patterns.sort(key=str)
        counts = np.array([row["count"] for row in patterns], dtype=float)
        votes = np.array([[np.nan if row[name] is None else row[name] for name in LABELERS] for row in patterns])
        truth, _ = labeler_reliability(votes, counts)
        facts = np.array([[row["kind"] == name for name in KINDS]
                          + [row[name] == vote for name in LABELERS for vote in (1, 0)]
                          + [row[name] == 1 for name in SHAPES] for row in patterns], dtype=float)
        weights = train_classifier(facts, truth, counts)
        limit = float(np.log(threshold / (1 - threshold)))

        def likely_span(span: Column) -> Column:
            score = F.lit(float(weights[-1]))
            for weight, fact in zip(weights, _features(span["kind"], span)):
                score = score + F.lit(float(weight)) * fact
            return score >= limit
    else:
        def likely_span(span: Column) -> Column:
            return likely
    return found.select("doc_id", F.filter("spans", lambda s: s["base"] | likely_span(s)).alias("spans"))
