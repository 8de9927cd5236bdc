"""Source tables of the order database snapshot and how to read them.

A source folder holds one Parquet table per source table, named
``<table>.parquet``.  Readers declare nothing about the schema: Parquet
carries it, and Catalyst pushes filters and column selections into the
scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.sources.naming import snake_case, snake_case_columns

# The nine order-database tables, by source schema.
DATABASE_TABLES = {
    "production": ["product", "product_subcategory", "product_category"],
    "sales": ["sales_person", "sales_territory", "sales_order_header", "sales_order_detail"],
    "person": ["person", "country_region"],
}
SOURCE_TABLES = [t for tables in DATABASE_TABLES.values() for t in tables]
RATINGS_TABLE = "product_rating"
RATES_TABLE = "rate_response"
ALL_INPUTS = SOURCE_TABLES + [RATINGS_TABLE, RATES_TABLE]

# The first column of each keyed source table is its key.
TABLE_KEYS = {
    "product": "product_id",
    "product_subcategory": "product_subcategory_id",
    "product_category": "product_category_id",
    "person": "business_entity_id",
    "sales_person": "business_entity_id",
    "sales_territory": "territory_id",
    "country_region": "country_region_code",
    "sales_order_header": "sales_order_id",
    "sales_order_detail": "sales_order_detail_id",
    "rate_response": "request_id",
}


FEW_TASKS = 8
SPREAD_FACTOR = 16


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that its scan reads in few tasks over the cluster's cores.

    A table stored as one small file is read by one task; one round-robin
    exchange then lets later steps use up to ``SPREAD_FACTOR`` times as many.
    Inputs with more than ``FEW_TASKS`` tasks never pay for that shuffle, and
    small ones don't end up as a file per core of a large cluster.
    """
    tasks = df.rdd.getNumPartitions()
    target = min(df.sparkSession.sparkContext.defaultParallelism, tasks * SPREAD_FACTOR)
    return df.repartition(target) if tasks <= FEW_TASKS and tasks < target else df


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from a source folder."""
    return spark.read.parquet(source_path(source_dir, name))


def stream_source(spark: SparkSession, folder: str, glob: str, max_files: int | None = None) -> DataFrame:
    """The tables of a folder whose names match ``glob``, as a stream of at most ``max_files`` files at once.

    A table may be one file or a folder of part files.
    """
    # In braces a plain name is a pattern too: a stream reads the path of a single file only as such.
    path = f"{folder.rstrip('/')}/{{{glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# Whole-number keys by which the large database tables are read in parallel.
SPLIT_KEYS = {"Product": "ProductID", "Person": "BusinessEntityID", "SalesOrderHeader": "SalesOrderID",
              "SalesOrderDetail": "SalesOrderDetailID"}
ROWS_PER_TASK = 1_000_000
MAX_CONNECTIONS = 16


def _read_table(spark: SparkSession, url: str, table: str, key: str | None, properties: Mapping[str, str],
                rows_per_task: int, max_connections: int) -> DataFrame:
    """A database table, read by several tasks if it has a key and is large enough."""
    if key:
        asked = f"(SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS n FROM {table}) bounds"
        low, high, rows = spark.read.jdbc(url, asked, properties=properties).first()
        tasks = min(max_connections, -(-rows // rows_per_task))
        if tasks > 1:
            # Rows beyond the bounds, added meanwhile, fall to the first and last task.
            return spark.read.jdbc(url, table, column=key, lowerBound=low, upperBound=high + 1, numPartitions=tasks,
                                   properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def extract_tables(spark: SparkSession, url: str, tables: Mapping[str, Sequence[str]] | None = None,
                   properties: Mapping[str, str] | None = None, split_keys: Mapping[str, str] | None = None,
                   rows_per_task: int = ROWS_PER_TASK, max_connections: int = MAX_CONNECTIONS) -> dict[str, DataFrame]:
    """Read a full snapshot of database tables over JDBC.

    ``tables`` maps a database schema to its table names (default: the
    nine order tables, such as Sales.SalesOrderHeader); the result is keyed
    by the landed snake_case name and its columns are in snake_case too.
    Tables named in ``split_keys`` are read by a task for every
    ``rows_per_task`` rows, but over ``max_connections`` connections at most;
    the database is asked for the smallest and largest key first.
    """
    tables = tables or {schema.title(): [name.title().replace("_", "") for name in names]
                        for schema, names in DATABASE_TABLES.items()}
    keys = SPLIT_KEYS if split_keys is None else split_keys
    return {snake_case(name): snake_case_columns(_read_table(
                spark, url, f"{schema}.{name}", keys.get(name), dict(properties or {}), rows_per_task, max_connections))
            for schema, names in tables.items() for name in names}
