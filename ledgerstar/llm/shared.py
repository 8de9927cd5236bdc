"""Files that every machine of the cluster can read.

Tables and binary files go to new folders under the cluster's checkpoint
folder, so that a lost executor takes nothing with it and a later step reads
exactly what an earlier one wrote.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a folder that does not exist yet, on shared storage."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: computed once, with known size."""
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address (file, HDFS, S3, GCS) and the path inside it."""
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    if "://" not in address:
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(address)
