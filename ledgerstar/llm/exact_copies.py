"""Finding and dropping documents whose texts are the same.

Grouping texts by digest sends all copies of one text to one task, and a single
boilerplate text may make up a third of a crawl.  So the frequent digests are
split off first.  A Misra-Gries summary of all digests, merged from one partial
summary per task, names every digest that could be frequent.  These few are
counted exactly, and those that do repeat are broadcast, so that their rows are
settled where they are read.  All other digests have few copies each and are
grouped with an ordinary shuffle.

Texts are read once, for their digests; everything after works on those.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared import stored

# The most digests that are broadcast.
FREQUENT = 1000
# Counters of the summary: it misses no digest that more than one row in about 5000 has.
COUNTERS = 24_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text, ignoring the case of A-Z; a null text counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def _groups(rows: DataFrame) -> DataFrame:
    """How many rows each digest has, and the last of them by id."""
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("last"))


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the row that stays of those with an equal text.

    Returns doc_id, keep_id (the largest id among equal texts), group_size, kept
    and text_sha256.  Case matters except for A-Z; null texts are equal to empty
    ones.  Exactly one row of each group is kept, even where rows repeat an id.
    A null id counts as the smallest.  No rows give no rows.
    """
    rows = stored(docs.select(F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    summary = F.call_function("approx_top_k", F.col("digest"), F.lit(FREQUENT), F.lit(COUNTERS))
    candidates = rows.agg(summary.alias("top")).select(F.explode("top.item").alias("digest"))
    frequent = stored(_groups(rows.join(F.broadcast(candidates), "digest", "left_semi"))
                      .where("group_size > 1"), "frequent-digests")
    settled = rows.join(F.broadcast(frequent), "digest")
    rest = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return settled.unionByName(rest.join(_groups(rest), "digest")).select(
        F.col("id").alias(doc_id), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns.

    Of rows alike in id and text, which may differ in other columns, any one stays.
    """
    marked = mark_copies(docs, text, doc_id).groupBy(F.col(doc_id).alias("id"), F.col("text_sha256").alias("digest"))
    dropped = stored(marked.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
                     .where("not kept or rows > 1"), "dropped-copies")
    keyed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"))
    same = keyed["id"].eqNullSafe(dropped["id"]) & (keyed["digest"] == dropped["digest"])
    repeated = dropped.where("kept")
    single = keyed.join(dropped, same, "left_anti")
    one_each = keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"])
    return single.unionByName(one_each).select("doc.*")
