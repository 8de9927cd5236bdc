"""Keyed tables: blocked rewrites, emptied blocks and replayed batches."""

from __future__ import annotations

import tempfile

from ledgerstar.sources.lake import Lake
from ledgerstar.streaming.state import KeyedTable

SCHEMA = "k bigint, v string, ts int"


def test_blocked_table_updates_only_touched_blocks(spark):
    spark.conf.set("spark.ledgerstar.stateBlockSize", "10")
    try:
        lake = Lake(spark, tempfile.mkdtemp(prefix="keyed-"))
        table = KeyedTable(lake, "stream", "t", ["k"], spark.createDataFrame([], SCHEMA).schema,
                           block_by="k")
        first = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (15, "c", 1), (27, "d", 1)], SCHEMA)
        assert table.upsert_latest(first, 0, "ts")
        # Older versions lose, newer versions win, repeated keys in a batch keep the newest.
        second = spark.createDataFrame([(1, "a-old", 0), (2, "b-new", 2), (2, "b-newer", 3)], SCHEMA)
        assert table.upsert_latest(second, 1, "ts")
        assert not table.upsert_latest(second, 1, "ts")
        got = {r.k: r.v for r in table.read().collect()}
        assert got == {1: "a", 2: "b-newer", 15: "c", 27: "d"}
        # Removing every key of a block leaves that block empty.
        gone = spark.createDataFrame([(15,)], "k bigint")
        assert table.upsert(spark.createDataFrame([(30, "e", 1)], SCHEMA), 2, remove=gone)
        got = {r.k: r.v for r in table.read().collect()}
        assert got == {1: "a", 2: "b-newer", 27: "d", 30: "e"}
        assert table.applied_batch() == 2
    finally:
        spark.conf.unset("spark.ledgerstar.stateBlockSize")


def test_batch_reads_and_writes_only_the_blocks_it_touches(spark):
    spark.conf.set("spark.ledgerstar.stateBlockSize", "10")
    try:
        lake = Lake(spark, tempfile.mkdtemp(prefix="keyed-"))
        schema = "line bigint, parent bigint, v string, ts int"
        table = KeyedTable(lake, "stream", "t", ["line"], spark.createDataFrame([], schema).schema,
                           block_by="parent", keep_for=0)
        table.upsert_latest(spark.createDataFrame(
            [(1, 5, "a", 1), (2, 15, "b", 1), (31, 25, "c", 1), (32, None, "d", 1)], schema), 0, "ts")
        before = lake.about("stream", "t")["parts"]
        assert set(before) == {"0", "1", "2", "-1"}
        # A line moves to another parent: the blocks of both are written, the others stay.
        table.upsert_latest(spark.createDataFrame([(2, 7, "b2", 2)], schema), 1, "ts")
        after = lake.about("stream", "t")
        assert {part for part in before if after["parts"].get(part) != before[part]} == {"0", "1"}
        assert "1" not in after["parts"] and after["rows"] == 4
        near = table.read(near=spark.createDataFrame([(21,)], "parent bigint"))
        assert [r.v for r in near.collect()] == ["c"]
        assert near.inputFiles() and all("key_block=2/" in file for file in near.inputFiles())
        assert [r.v for r in table.rows_of(spark.createDataFrame([(2,)], "line bigint")).collect()] == ["b2"]
        # A batch without rows only counts as applied.
        assert table.upsert(spark.createDataFrame([], schema), 2)
        assert table.applied_batch() == 2 and table.read().count() == 4
        # So does one that only removes rows, even all rows of a block.
        assert table.upsert(spark.createDataFrame([], schema), 3, remove=spark.createDataFrame([(31,)], "line bigint"))
        assert sorted(r.v for r in table.read().collect()) == ["a", "b2", "d"]
    finally:
        spark.conf.unset("spark.ledgerstar.stateBlockSize")
