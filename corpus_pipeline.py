"""From raw documents to packed training sequences.

Five stages, each working on all that the one before kept: reject documents of
low quality, take out boilerplate lines, keep one document of each
near-duplicate group, reject documents that leak benchmark items, and pack the
rest into sequences.  Every stage's result is written to shared storage and
read back, so a lost machine costs at most part of one stage.

Rows without a doc_id are never rejected as duplicates or leaks.  Of rows alike in
doc_id and text one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import queries
from ledgerstar.llm.decontaminate import benchmark_matches
from ledgerstar.llm.line_dedup import remove_widespread_lines
from ledgerstar.llm.packing import pack_sequences
from ledgerstar.llm.shared import stored
from ledgerstar.llm.simhash import near_duplicates


# Short documents would otherwise fill a sequence by the hundred, and long ones dominate its attention cost.
MAX_DOCUMENTS = 64
MAX_ATTENTION = 3 * 2048 ** 2 // 4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that most of their nearest labelled neighbours call good."""
    score = "quality of this stage"
    return queries.with_quality(spark, docs, sf_dir, score).where(F.col(score) >= 0.5).select(*docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites carry."""
    cleaned = remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct().withColumn("again", F.lit(False))
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select(
        "doc_id", F.lit(True).alias("again"))
    special = stored(copies.unionByName(repeated.join(copies, "doc_id", "left_anti")), "copies")
    single = docs.join(special, "doc_id", "left_anti")
    one_each = docs.join(special.where("again"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(*docs.columns).unionByName(one_each.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    matches = benchmark_matches(docs, queries.table(spark, sf_dir, "benchmark"))
    leaks = stored(matches.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document, with its token ids and its place in a sequence."""
    return pack_sequences(docs, queries.tokenizer_file(), max_documents=MAX_DOCUMENTS, max_attention=MAX_ATTENTION)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
