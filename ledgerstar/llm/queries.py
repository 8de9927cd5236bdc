"""The operations applied to the tables of a source folder, with production settings.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``labels`` and ``benchmark``, works on whole tables and whole texts,
and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.decontaminate import benchmark_matches
from ledgerstar.llm.exact_copies import mark_copies
from ledgerstar.llm.html_text import extract_main_text
from ledgerstar.llm.line_dedup import remove_widespread_lines
from ledgerstar.llm.packing import pack_sequences
from ledgerstar.llm.personal_data import KINDS, personal_spans
from ledgerstar.llm.quality import fit_quality_model, quality_score
from ledgerstar.llm.shared import new_folder
from ledgerstar.llm.simhash import near_duplicates
from ledgerstar.llm.token_files import read_token_files, write_token_files
from ledgerstar.llm.version_sketch import compare_with_edited
from ledgerstar.llm.warc import read_archives, write_archives

TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
END_ID = 2


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def with_quality(spark: SparkSession, docs: DataFrame, source_dir: str, name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name``: the quality learnt from the labels that aren't held out."""
    labels = table(spark, source_dir, "labels").where(~held_out())
    model = fit_quality_model(docs, labels)
    return docs.withColumn(name, quality_score(docs, model))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, 0 to 1, with whether its label was held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return with_quality(spark, docs, source_dir).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def remove_site_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that five or more sites carry."""
    cleaned = remove_widespread_lines(table(spark, source_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its near-duplicate group."""
    return near_duplicates(table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE)


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, reworded numbers, names and units included."""
    return benchmark_matches(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    packed = pack_sequences(table(spark, source_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data every document holds, and where.

    The counts and the digest cover the base spans alone; ``spans`` lists
    those that the vote added too.
    """
    found = personal_spans(table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def base(kind: str | None = None) -> Column:
        return F.filter("spans", lambda s: s["base"] & (F.lit(kind is None) | (s["kind"] == F.lit(kind))))

    return found.select("doc_id", *[F.size(base(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(base()), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to files and describe each document as read back."""
    files = write_token_files(table(spark, source_dir, "documents"), tokenizer_file(),
                              new_folder(spark, "token-ids"), END_ID)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe each record as read back."""
    archives = write_archives(table(spark, source_dir, "pages"), new_folder(spark, "warc"))
    return read_archives(archives).drop("payload")


def fingerprint_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited version and to the next document."""
    return compare_with_edited(table(spark, source_dir, "documents"))


def mark_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return mark_copies(table(spark, source_dir, "documents"))
