"""Near-duplicate documents by SimHash fingerprints within a few bits.

Equal fingerprints are merged first, so copies cost nothing.  The rest is
compared exactly, in tiles, with numpy: exclusive-or, then a bit count.  Two
fingerprints within the radius agree entirely on some of their segments, so
only fingerprints alike there share a tile group, and inside a group tiles
whose population counts differ beyond the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerstar.llm.components import connected_components
from ledgerstar.llm.shared import stored

SEED = 42
GROUP = 8192
TILE = 1024


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a whole text; 0 for a text without words.

    Letters A-Z count as lower case and words end at ASCII white space.  A bit
    is 1 if it is set in over half of the shingles' XXH64 values.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, 65536):
        block = np.fromiter(hashes, dtype="<u8", count=min(65536, total - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, print) of every document; the print is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, print long"))


def agreement_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under at least one.

    With the 64 bits cut into more segments than the radius, differing bits
    leave some segments untouched.  The masks have enough bits to spread
    ``count`` fingerprints over groups of about ``GROUP``.
    """
    bits = ceil(log2(max(count / GROUP, 1)))
    for segments in range(radius + 1, 2 * radius + 4):
        edges = [round(64 * i / segments) for i in range(segments + 1)]
        chosen = [[p for s in part for p in range(edges[s], edges[s + 1])]
                  for part in combinations(range(segments), segments - radius)]
        if min(map(len, chosen)) >= bits:
            break
    return sorted({sum(1 << p for p in places[:bits]) for places in chosen})


def link_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one of its component, by tiled comparison."""
    weight = np.bitwise_count(prints)
    order = np.argsort(weight, kind="stable")
    prints, weight, root = prints[order], weight[order], np.arange(len(prints))
    for start in range(0, len(prints), TILE):
        rows = prints[start:start + TILE, None]
        heaviest = int(weight[min(start + TILE, len(prints)) - 1])
        stop = np.searchsorted(weight, heaviest + radius, side="right")
        for other in range(start, stop, TILE):
            near = np.bitwise_count(rows ^ prints[None, other:min(other + TILE, stop)]) <= radius
            a, b = np.nonzero(near)
            join_roots(root, a + start, b + other)
    first = np.full(len(prints), len(prints))
    np.minimum.at(first, root, order)
    result = np.empty_like(root)
    result[order] = first[root]
    return result


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees that links a-b connect; afterwards every node points at its root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct, column print) within the radius.

    Each group yields a link from a fingerprint to the first of its component
    there, not all pairs.  A group over ``GROUP`` is cut into slices, and each
    pair of slices is compared by itself.
    """
    masks = agreement_masks(prints.count(), radius)
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
        for i, m in enumerate(masks)])).alias("k")).select("print", "k.*")
    sizes = keyed.groupBy("mask", "key").agg(F.ceil(F.count("*") / (2 * GROUP)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    cells = (keyed.join(sizes, ["mask", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["print"].to_numpy())
        first = values[link_within(values.view(np.uint64), radius)]
        linked = first != values
        return pd.DataFrame({"a": values[linked], "b": first[linked]})

    return cells.groupBy("mask", "key", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Null and empty texts have fingerprint zero and
    link like any other.  Rows with a null id take part but never name a
    component; repeated rows give repeated results.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_prints(distinct.select("print"), radius))
    member = (distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(member.join(smallest, "root").select("print", "component_id"), "components")
    return (prints.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
