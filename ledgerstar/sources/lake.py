"""Layered table storage: raw, staging and main tables as Parquet folders.

A table is published by writing a new version beside the old one and then
naming it in the table's small ``_build`` file, so a reader never sees a
half-written table, and one that has opened the old version can finish.  The
file also names the build that produced the version; a build whose id no longer
matches its inputs is stale and gets rebuilt.

Versions are numbered.  A new one takes the lowest number that is not in use and
has not been for a while, so that it overwrites what no reader needs any more,
whichever process wrote it.  A table may be split into parts by a column: each
part then has a version of its own, and an update writes only some of them.  One
process at a time may publish a table.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BUILD_FILE = "_build"
VERSION = "table_version"
WHOLE = ""  # the only part of a table that isn't split
# How many seconds a replaced version stays readable at least.
KEEP_CONF = "spark.ledgerstar.keepReplacedFor"
DEFAULT_KEEP = "86400"
# Tables take about a third less space than in the default format, for little more work.
COMPRESSION = "zstd"


class FileSystem:
    """Thin helper over Hadoop's FileSystem for one Spark session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def size(self, path: str) -> int:
        """Bytes of the files under a path; 0 if there are none."""
        return int(self._fs(path).getContentSummary(self._path(path)).getLength()) if self.exists(path) else 0

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        fs = self._fs(path)
        return str(fs.makeQualified(self._path(path)).toString())

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def fingerprint(self, path: str) -> str:
        """Digest of the names, sizes and change times of the files under a path."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return "missing"
        entries = []
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            name = str(st.getPath().toString())
            leaf = name.rsplit("/", 1)[-1]
            if leaf.startswith(("_", ".")):
                continue
            entries.append(f"{name}|{st.getLen()}|{st.getModificationTime()}")
        entries.sort()
        return hashlib.sha1("\n".join(entries).encode()).hexdigest()


def build_id(*parts: object) -> str:
    """Stable id of a build from its name, parameters and input ids."""
    text = json.dumps([str(p) for p in parts], sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()


class Lake:
    """The raw, staging and main layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        return self.fs.exists(f"{self.path(layer, name)}/{BUILD_FILE}")

    def about(self, layer: str, name: str) -> dict:
        """What was recorded when the table was published; empty for a missing table."""
        text = self.fs.read_text(f"{self.path(layer, name)}/{BUILD_FILE}")
        return json.loads(text) if text else {}

    def current_build(self, layer: str, name: str) -> str | None:
        return self.about(layer, name).get("build")

    def rows(self, layer: str, name: str) -> int | None:
        return self.about(layer, name).get("rows")

    def parts(self, layer: str, name: str) -> list[int]:
        """The values that the published table is split by."""
        return sorted(int(part) for part in self.about(layer, name).get("parts", {}) if part != WHOLE)

    def read(self, layer: str, name: str, only: str | None = None,
             only_parts: Iterable[int] | None = None) -> DataFrame:
        """The published version; it stays readable while the next one is published.

        ``only`` is a condition on the column that splits the table; other
        parts are then not read.  With ``only_parts`` other parts aren't even listed.
        """
        about = self.about(layer, name)
        if only_parts is not None:
            about["parts"] = {str(part): about["parts"][str(part)] for part in only_parts if str(part) in about["parts"]}
        return self._open(about, self.path(layer, name), only)

    def _open(self, about: dict, path: str, only: str | None = None) -> DataFrame:
        schema, split = StructType.fromJson(about["schema"]), about["split"]
        if about["buckets"]:
            return self._bucketed(f"{path}/{VERSION}={about['parts'][WHOLE]}", schema, **about["buckets"])
        if not split:
            return self.spark.read.schema(schema).parquet(f"{path}/{VERSION}={about['parts'][WHOLE]}")
        folders = [f"{path}/{split}={part}/{VERSION}={version}" for part, version in about["parts"].items()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        whole = StructType(list(schema)).add(split, IntegerType()).add(VERSION, IntegerType())
        df = self.spark.read.schema(whole).option("basePath", path).parquet(*folders)
        return (df.where(only) if only else df).drop(split, VERSION)

    def _bucketed(self, folder: str, schema: StructType, table: str, column: str, number: int) -> DataFrame:
        """Bucketed files as a table, which tells Spark that equal keys lie in equal buckets."""
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
                           f"SORTED BY (`{column}`) INTO {number} BUCKETS LOCATION '{folder}'")
        return self.spark.table(table)

    def _free_version(self, about: dict, parts: Iterable[str], keep: float) -> int:
        """The lowest version number that none of ``parts`` uses or used a short while ago."""
        parts = set(parts)
        taken = {version for part, version in about.get("parts", {}).items() if part in parts}
        taken |= {version for part, version, until in about.get("replaced", []) if part in parts
                  and until > time.time() - keep}
        return next(number for number in range(len(taken) + 1) if number not in taken)

    def publish(self, df: DataFrame, layer: str, name: str, build: str = "", split: str | None = None,
                buckets: tuple[str, int] | None = None, only_parts: Iterable[int] | None = None,
                keep_for: float | None = None, gather: bool = True, **facts: str) -> int:
        """Write ``df`` as the new version of a table and return the table's row count.

        ``split`` names an integer column whose values become parts of the table;
        readers get the table without it.  With ``only_parts`` these parts are
        replaced by ``df`` and the others stay.  ``buckets`` (column, number)
        deals rows out by a key instead, so that tables dealt out alike are
        joined without moving rows.  Each bucket is gathered into one file first; with
        ``gather=False`` every task writes its own file of each bucket instead, and no
        rows are moved.  ``facts`` are recorded with the table.
        Versions replaced less than ``keep_for`` seconds ago are not overwritten
        (by default the session's ``spark.ledgerstar.keepReplacedFor``, a day).
        """
        about, path = self.about(layer, name), self.path(layer, name)
        old = about.get("parts", {}) if about.get("split") == split else {}
        keep = float(self.spark.conf.get(KEEP_CONF, DEFAULT_KEEP)) if keep_for is None else keep_for
        replaced_parts = set(old) if only_parts is None else {str(part) for part in only_parts}
        version = self._free_version(about, replaced_parts | {WHOLE}, keep)
        token = uuid.uuid4().hex[:12]
        written, count = Observation(f"rows-{token}"), F.count(F.lit(1)).alias("rows")
        table = f"ledgerstar_{token}"
        if split:
            schema = df.drop(split).schema
            values = F.array_join(F.collect_set(F.col(split).cast("string")), ",").alias("parts")
            # Counted after the shuffle: Spark leaves out what comes before one that turns out empty.
            out = df.withColumn(VERSION, F.lit(version)).hint("rebalance", split).observe(written, count, values)
            (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
             .partitionBy(split, VERSION).parquet(path))
            new = {part: version for part in (written.get["parts"] or "").split(",") if part}
        else:
            schema, new = df.schema, {WHOLE: version}
            folder = f"{path}/{VERSION}={version}"
            if buckets:
                column, number = buckets
                rows = df.observe(written, count)
                ((rows.repartition(number, column) if gather else rows).write.mode("overwrite")
                 .option("compression", COMPRESSION).bucketBy(number, column).sortBy(column)
                 .option("path", folder).saveAsTable(table))
            else:
                df.observe(written, count).write.mode("overwrite").option("compression", COMPRESSION).parquet(folder)
        rows = int(written.get["rows"])
        now = time.time()
        parts = {part: number for part, number in old.items() if part not in replaced_parts} | new
        replaced = [entry for entry in about.get("replaced", []) if entry[2] > now - keep]
        replaced += [[part, number, now] for part, number in about.get("parts", {}).items()
                     if parts.get(part) != number]
        record = {"build": build, "rows": rows, "schema": schema.jsonValue(), "split": split, "parts": parts,
                  "buckets": {"table": table, "column": buckets[0], "number": buckets[1]} if buckets else None,
                  "replaced": replaced, **facts}
        if len(parts) > len(new):
            # Rows of the parts that were replaced are counted from their files' footers.
            before = {part: number for part, number in old.items() if part in replaced_parts}
            record["rows"] = rows = rows + about["rows"] - self._open({**about, "parts": before}, path).count()
        self.fs.write_text(f"{path}/{BUILD_FILE}", json.dumps(record))
        return rows
