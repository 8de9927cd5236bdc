"""Product rating files: reading CSV files by pattern and selecting landed rows.

Rating files are CSV with a header row; every value is read as text and
kept unchanged (no trimming, blank stays blank).  The file each row came
from is recorded in ``source_file`` relative to the root folder.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.sources.lake import FileSystem

RATING_COLUMNS = ["productid", "rating_product", "rating_overall", "rating_date"]
RATING_SCHEMA = ", ".join(f"{c} string" for c in RATING_COLUMNS)
DEFAULT_PATTERN = "ratings/**/*.csv"
# The scheme and host that an address begins with.
LOCATION = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
# CSV text is never read as NULL: no field equals this marker.
NO_NULL_MARKER = "\u0000"


def glob_to_regex(pattern: str) -> str:
    """Java/Python regex for a path glob.

    ``**/`` matches any number of folders, ``*`` any text within one path
    segment, ``?`` one character, ``[...]`` a class and ``{a,b}``
    alternatives.
    """
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("**/", i):
            out.append("(?:[^/]*/)*")
            i += 3
            continue
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        elif ch == "{":
            j = pattern.find("}", i)
            if j < 0:
                out.append(re.escape(ch))
            else:
                alts = pattern[i + 1:j].split(",")
                out.append("(?:" + "|".join(re.escape(a) for a in alts) + ")")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


def matches_pattern(path: Column | str, pattern: str) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    return F.coalesce(col.rlike(glob_to_regex(pattern)), F.lit(False))


def read_csv_glob(spark: SparkSession, root: str, pattern: str, schema: str | None = None,
                  file_col: str = "source_file") -> DataFrame:
    """Read every CSV file under ``root`` whose relative path matches ``pattern``.

    Files are listed recursively and filtered by the pattern, so one scan
    covers any number of files and Spark splits the work by file.  The
    header row names the columns; without a ``schema`` every column is
    text.  An empty field stays an empty string (only a missing field is
    NULL).  Header-only or empty files add no rows.  ``file_col`` holds
    each row's file path relative to ``root``.
    """
    files = FileSystem(spark)
    base = files.qualify(root)
    last = pattern.rsplit("/", 1)[-1]
    # List only files with the pattern's extension; the full pattern is applied below.
    name_filter = "*." + last.rsplit(".", 1)[-1] if "." in last else "*"
    reader = (spark.read.option("header", "true").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", name_filter)
              .option("nullValue", NO_NULL_MARKER).option("emptyValue", ""))
    df = reader.schema(schema).csv(base) if schema else reader.csv(base)
    # File addresses are URL-encoded, and a scheme may be followed by one slash or by three.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = len(re.sub(LOCATION, "", base).rstrip("/")) + 2
    rel = F.substr(F.regexp_replace(path, LOCATION, ""), F.lit(folder))
    with_file = df.select(*df.columns, rel.alias(file_col))
    return with_file.where(matches_pattern(file_col, pattern))


def read_rating_csvs(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Read the product rating files under ``root`` matching ``pattern``, all as text."""
    return read_csv_glob(spark, root, pattern, RATING_SCHEMA).select(*RATING_COLUMNS, "source_file")


def select_rating_rows(ratings: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rows of an already-read rating table whose ``source_file`` matches ``pattern``."""
    return ratings.where(matches_pattern("source_file", pattern)).select(
        *RATING_COLUMNS, "source_file")
