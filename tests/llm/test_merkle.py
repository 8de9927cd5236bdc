"""Roots and witnesses against a tree that is built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ledgerstar.llm.merkle import BLOCK, FAN, field_digest, folded, with_witnesses, witness_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    """All levels of the tree over ``nodes``, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], i: int) -> str:
    found = ""
    for level in levels[:-1]:
        run = i // FAN * FAN
        found += "".join(level[run:i] + level[i + 1:run + FAN])
        i //= FAN
    return found


def test_every_witness_leads_to_the_root(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "hot": BLOCK + 20, **{f"s{i:02}": 2 for i in range(12)}}
    rows = [(i * 7 % 10_007, name, str(i)) for name, size in sizes.items() for i in range(size)]
    rows += [(5, "a", "again"), (5, "a", "again"), (None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    result = with_witnesses(docs.withColumn("leaf", field_digest("doc_id", "source", "text")), "source", "doc_id")
    found = result.select("doc_id", "source", "text", "leaf", "subroot", "root", witness_digest().alias("proof"),
                          folded("leaf").alias("folded")).collect()

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf(row)))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    within = {name: levels_of([node for _, node in sorted(trees[name])]) for name in names}
    across = levels_of([within[name][-1][0] for name in names])
    assert len(found) == len(rows)
    for row in found:
        tree = within[row.source]
        assert row.leaf == leaf((row.doc_id, row.source, row.text))
        assert row.subroot == tree[-1][0] and row.root == row.folded == across[-1][0]
        places = [i for i, node in enumerate(tree[0]) if node == row.leaf]
        assert row.proof in [digest(siblings(tree, i) + siblings(across, names.index(row.source))) for i in places]


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    leaves = docs.selectExpr("*", "if(doc_id = 9, 'changed', text) as now").select(
        "doc_id", "source", field_digest("doc_id", "text").alias("leaf"), field_digest("doc_id", "now").alias("now"))
    changed = with_witnesses(leaves, "source", "doc_id").where(folded("now") != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [9]


def test_small_datasets(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert with_witnesses(empty, "source", "doc_id").collect() == []
    lone = with_witnesses(spark.createDataFrame([(1, None, "ab")], empty.schema), "source", "doc_id").collect()
    assert [(r.subroot, r.root, r.witness) for r in lone] == [("ab", "ab", [])]
