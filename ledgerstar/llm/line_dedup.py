"""Removing lines that many distinct sites carry.

Menus, licence notes and slogans repeat across sites, while a text that one
site repeats is that site's own matter.  So a line is judged by the number of
distinct sites that carry it.  HyperLogLog sketches give that number for every
line in one aggregation, in which each task merges what it has read before
anything is shuffled; only lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared import stored

SKETCH_BITS = 12


def _hash_pair(*columns: Column) -> Column:
    """128 bits, so that unlike values practically never meet."""
    return F.struct(F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit(1), *columns).alias("h2"))


def _document_lines(docs: DataFrame, text: str, site: str, doc_id: str) -> DataFrame:
    """One row per line that isn't blank: row key, position, line hash, site and id."""
    parts = F.split(F.col(text), "\n")
    return (docs.select(_hash_pair(F.col(doc_id), F.col(text)).alias("row_key"),
                        F.col(doc_id).alias("id"), F.col(site).cast("string").alias("site"),
                        F.posexplode(parts).alias("position", "line"))
            .withColumn("line", F.lower(F.trim("line"))).where("line != ''")
            .select("row_key", "id", "site", "position", _hash_pair(F.col("line")).alias("line_key")))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` distinct sites, and the first document with each.

    A sketch of 4096 registers errs by under 2 % (one standard deviation).
    Estimates within 8 % or one site of the threshold are replaced by exact
    counts.
    """
    margin = max(1.0, 0.08 * min_sites)
    spread = stored(
        lines.where("site IS NOT NULL").groupBy("line_key")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("id").alias("first_id"))
        .select("line_key", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites - margin), "line-spread")
    sure = spread.where(F.col("sites") > min_sites + margin)
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (lines.where("site IS NOT NULL").join(near.select("line_key"), "line_key", "left_semi")
             .select("line_key", "site").distinct().groupBy("line_key").count()
             .where(F.col("count") >= min_sites))
    return stored(sure.select("line_key", "first_id").unionByName(
        near.join(exact, "line_key").select("line_key", "first_id")), "widespread-lines")


def remove_widespread_lines(docs: DataFrame, min_sites: int = 5, text: str = "text",
                            site: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with every widespread line taken out of all documents but the first.

    Lines are compared without case and outer spaces; blank lines stay.  The
    document with the smallest id keeps the line, so that a text copied whole
    to many sites survives once.  Every row stays, with the same columns; a
    document of nothing but repeated lines ends up empty, a null text stays
    null.  Rows without a site don't count towards the spread, rows alike in
    id and text are treated alike.
    """
    lines = _document_lines(docs, text, site, doc_id)
    repeated = widespread_lines(lines, min_sites)
    removed = (lines.join(repeated, "line_key").where(~F.col("id").eqNullSafe(F.col("first_id")))
               .groupBy("row_key").agg(F.collect_set("position").alias("removed")))
    keyed = docs.select(F.struct("*").alias("row"),
                        _hash_pair(F.col(doc_id), F.col(text)).alias("row_key"))
    kept = F.array_join(F.filter(F.split(F.col("row")[text], "\n"),
                                 lambda _, i: ~F.array_contains("removed", i)), "\n")
    cleaned = F.when(F.col("removed").isNull(), F.col("row")[text]).otherwise(kept)
    return (keyed.join(removed, "row_key", "left")
            .select(*[(cleaned if name == text else F.col("row")[name]).alias(name)
                      for name in docs.columns]))
