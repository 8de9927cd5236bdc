"""Landing and building the sales star schema in a layered lake.

``StarBuild`` knows every table of the pipeline, which tables each one
reads and how to compute it.  Every published table records a build id:
a digest of its name, its parameters and the build ids of its inputs
(for landed tables, a digest of the source files).  A table is current
when its recorded id equals the id its inputs call for; ``ensure``
rebuilds exactly the tables that are missing or stale, in dependency
order, which is what a restarted refresh needs, and ``force=True``
rebuilds unconditionally (the nightly full refresh).

Order headers and lines are landed in matching buckets of the order id, so that
joining them moves no rows.  The order-line fact is split by order month: reports
on a period read its months only, and updates rewrite the months they touch.

Layers: ``raw`` (landed copies), ``staging`` (cleaned models), ``main``
(the star) and ``quarantine`` (rows set aside by validation).
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.plans import history, marts, staging
from ledgerstar.session import lake_root
from ledgerstar.sources import rates as R
from ledgerstar.sources.lake import Lake, build_id
from ledgerstar.sources.naming import snake_case_columns
from ledgerstar.sources.ratings import DEFAULT_PATTERN, read_rating_csvs, select_rating_rows
from ledgerstar.sources.tables import (FEW_TASKS, RATES_TABLE, RATINGS_TABLE, SOURCE_TABLES, read_source,
                                       source_path, spread)

BUILD_VERSION = "4"
RAW, STAGING, MAIN, QUARANTINE = "raw", "staging", "main", "quarantine"
LANDED_RATES = "exchange_rate"
# What the rate service has answered in a refresh that isn't complete yet.
OPEN_ANSWERS = "rate_answers"
# Tables dealt out by order id, into as many buckets as the session says or else their size asks for.
BY_ORDER = {"sales_order_header", "sales_order_detail"}
BUCKETS_CONF = "spark.ledgerstar.orderBuckets"
BUCKETS_PER_CORE = 4
# Source bytes of both tables in a bucket at most: a task can then sort its bucket in memory.
BUCKET_BYTES = 64 << 20
# A bucket has a file for each task that deals out rows; on clusters with more cores than this, one for each core.
MOST_BUCKET_FILES = 100

STAGING_MODELS = ["stg_product", "stg_salesperson", "stg_territory", "stg_sales_order",
                  "stg_date", "stg_exchange_rate"]
MART_MODELS = ["dim_product", "dim_salesperson", "dim_territory", "dim_date", "fact_sales"]
MODELS = STAGING_MODELS + MART_MODELS

# Independent jobs submitted at once; Spark runs their tasks side by side.
PARALLEL_JOBS = 4

# What each table reads, as (layer, name) pairs.
INPUTS: dict[tuple[str, str], list[tuple[str, str]]] = {
    (RAW, LANDED_RATES): [(RAW, RATES_TABLE)],
    (STAGING, "stg_product"): [(RAW, "product"), (RAW, "product_subcategory"),
                               (RAW, "product_category"), (RAW, RATINGS_TABLE)],
    (STAGING, "stg_salesperson"): [(RAW, "sales_person"), (RAW, "person")],
    (STAGING, "stg_territory"): [(RAW, "sales_territory"), (RAW, "country_region")],
    (STAGING, "stg_sales_order"): [(RAW, "sales_order_header"), (RAW, "sales_order_detail")],
    (STAGING, "stg_date"): [(STAGING, "stg_sales_order")],
    (STAGING, "stg_exchange_rate"): [(RAW, LANDED_RATES), (STAGING, "stg_date")],
    (MAIN, "dim_product"): [(STAGING, "stg_product")],
    (MAIN, "dim_salesperson"): [(STAGING, "stg_salesperson"), (STAGING, "stg_territory")],
    (MAIN, "dim_territory"): [(STAGING, "stg_territory")],
    (MAIN, "dim_date"): [(STAGING, "stg_date")],
    (MAIN, "fact_sales"): [(STAGING, "stg_sales_order"), (MAIN, "dim_date"),
                           (STAGING, "stg_exchange_rate")],
    (MAIN, "flat_sales"): [(MAIN, "fact_sales"), (MAIN, "dim_date"), (MAIN, "dim_product"),
                           (MAIN, "dim_salesperson"), (MAIN, "dim_territory")],
    (MAIN, "fact_orders"): [(RAW, "sales_order_header"), (RAW, "sales_order_detail"), (RAW, LANDED_RATES)],
    (MAIN, "sales_cube"): [(MAIN, "flat_sales")],
    (MAIN, "dim_salesperson_history"): [(RAW, "sales_person_load"), (RAW, "person"),
                                        (STAGING, "stg_territory")],
}


def layer_of(model: str) -> str:
    return STAGING if model.startswith("stg_") else MAIN


def today_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def dependency_levels(models: Sequence[str]) -> list[list[str]]:
    """Models grouped so that each group only reads tables of earlier groups."""
    wanted = list(models)
    level: dict[str, int] = {}

    def depth(m: str) -> int:
        if m not in level:
            deps = [n for (layer, n) in INPUTS.get((layer_of(m), m), []) if layer != RAW]
            level[m] = 1 + max((depth(d) for d in deps), default=-1)
        return level[m]

    groups: dict[int, list[str]] = {}
    for m in wanted:
        groups.setdefault(depth(m), []).append(m)
    return [groups[k] for k in sorted(groups)]


def run_parallel(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_JOBS) -> list:
    """Run independent Spark jobs from a few threads; results in task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def published_star(spark: SparkSession, source_dir: str) -> StarBuild:
    """The star as it was last published, with the date its months on sale were counted to.

    Reports use it, so that reading a table never rebuilds it for another date.
    """
    star = StarBuild(spark, source_dir)
    as_of = star.lake.about(STAGING, "stg_product").get("as_of")
    return StarBuild(spark, source_dir, as_of=as_of) if as_of else star


class StarBuild:
    """Land a source snapshot and build the star schema from it.

    ``source_dir`` holds the source tables; ``lake`` is where tables are
    published (by default a folder for this source under the shared
    lake root).  ``as_of`` fixes the date used for months on sale
    (default: today), ``currency`` the rate currency of the fact, and
    ``rating_pattern`` which rating files are landed: from the CSV files under
    ``rating_root``, or else from the source folder's table of rows already read.
    Without either, ratings come from where they were landed from last.  With
    ``rates_until``, rate responses fetched later are left out.
    """

    def __init__(self, spark: SparkSession, source_dir: str, lake: Lake | None = None,
                 as_of: _dt.date | str | None = None, currency: str = "USD",
                 rating_pattern: str | None = None, rating_root: str | None = None,
                 rates_until: _dt.datetime | str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.lake = lake or Lake(spark, lake_root(spark, self.source_dir))
        self.as_of = str(as_of) if as_of is not None else str(today_utc())
        self.currency = currency
        if rating_pattern is None and rating_root is None:
            landed = self.lake.about(RAW, RATINGS_TABLE)
            rating_pattern, rating_root = landed.get("rating_pattern"), landed.get("rating_root")
        self.rating_pattern = rating_pattern or DEFAULT_PATTERN
        self.rating_root = rating_root
        self.rates_until = rates_until
        self._expected: dict[tuple[str, str], str] = {}
        self._locks: dict[tuple[str, str], threading.Lock] = {}
        self._guard = threading.Lock()

    # --- build ids ----------------------------------------------------------

    def _params(self, layer: str, name: str) -> list:
        if name == "stg_product":
            return [self.as_of]
        if name == "stg_exchange_rate":
            return [self.currency]
        if name == RATINGS_TABLE:
            return [self.rating_pattern]
        if name == LANDED_RATES and self.rates_until:
            return [self.rates_until]
        return []

    def _files(self, name: str) -> str:
        """What a landed table's files are like now; ratings stay current when their files are cleared away."""
        if name != RATINGS_TABLE or not self.rating_root:
            return self.lake.fs.fingerprint(source_path(self.source_dir, name))
        found = self.lake.fs.fingerprint(self.rating_root)
        return found if found != "missing" else self.lake.about(RAW, name).get("rating_files", found)

    def expected_build(self, layer: str, name: str) -> str:
        key = (layer, name)
        if key not in self._expected:
            if key in INPUTS:
                deps = [self.expected_build(*d) for d in INPUTS[key]]
            else:
                deps = [self._files(name)]
            self._expected[key] = build_id(BUILD_VERSION, layer, name, self._params(layer, name), deps)
        return self._expected[key]

    def is_current(self, layer: str, name: str) -> bool:
        return self.lake.current_build(layer, name) == self.expected_build(layer, name)

    # --- building -------------------------------------------------------------

    def table(self, layer: str, name: str) -> DataFrame:
        """The published table, built first if missing or stale."""
        self.ensure(layer, name)
        return self.lake.read(layer, name)

    def _lock(self, layer: str, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault((layer, name), threading.Lock())

    def ensure(self, layer: str, name: str, force: bool = False) -> int:
        """Publish a table unless it is current; returns its row count."""
        with self._lock(layer, name):
            if not force and self.is_current(layer, name):
                return int(self.lake.rows(layer, name) or 0)
            for dep in INPUTS.get((layer, name), []):
                self.ensure(*dep)
            return self.publish(self.compute(layer, name), layer, name)

    def publish(self, df: DataFrame, layer: str, name: str) -> int:
        """Publish ``df`` as the table that the current inputs call for, in the table's layout."""
        layout, facts = {}, {"as_of": self.as_of}
        if layer == RAW and name in BY_ORDER:
            cores = self.spark.sparkContext.defaultParallelism
            layout["buckets"] = "sales_order_id", self.order_buckets()
            # Moving rows pays only where the tasks that read them leave cores idle.
            layout["gather"] = df.rdd.getNumPartitions() < min(cores, FEW_TASKS + 1)
            df = df.coalesce(max(cores, MOST_BUCKET_FILES))
        if layer == RAW and name == RATINGS_TABLE:
            facts |= {"rating_pattern": self.rating_pattern, "rating_root": self.rating_root,
                      "rating_files": self._files(name)}
        if (layer, name) == (MAIN, "fact_sales"):
            df, layout["split"] = marts.with_month(df), marts.ORDER_MONTH
            facts |= self.loaded()
        return self.lake.publish(df, layer, name, build=self.expected_build(layer, name), **layout, **facts)

    def order_buckets(self) -> int:
        """Into how many buckets orders are dealt: enough for the cores, and more where one would be too large."""
        if fixed := self.spark.conf.get(BUCKETS_CONF, None):
            return int(fixed)
        number = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                     BUCKETS_PER_CORE * self.spark.sparkContext.defaultParallelism)
        size = sum(self.lake.fs.size(source_path(self.source_dir, name)) for name in BY_ORDER)
        # By doubling, the number seldom changes, so that tables landed at different times still match.
        while number * BUCKET_BYTES < size:
            number *= 2
        return number

    def loaded(self) -> dict[str, str]:
        """How far the landed orders and rates go: what a fact built from them holds."""
        changed = [self.lake.read(RAW, name).agg(F.max("modified_date")).first()[0] for name in sorted(BY_ORDER)]
        return {"loaded_to": str(max(filter(None, changed), default="")),
                "loaded_rates": self.expected_build(RAW, LANDED_RATES)}

    def compute(self, layer: str, name: str) -> DataFrame:
        """The DataFrame of a table from its (published) inputs."""
        if layer == RAW:
            return self._land(name)
        builder: Callable[[], DataFrame] = getattr(self, f"_build_{name}")
        return builder()

    def _land(self, name: str) -> DataFrame:
        if name == LANDED_RATES:
            responses = self.lake.read(RAW, RATES_TABLE)
            if self.rates_until:
                responses = responses.where(F.col("fetched_at") <= F.lit(str(self.rates_until)).cast("timestamp_ntz"))
            R.check_statuses(responses)
            R.check_bodies(responses)
            return R.flatten_rates(responses)
        if name == RATINGS_TABLE and self.rating_root:
            return read_rating_csvs(self.spark, self.rating_root, self.rating_pattern)
        df = snake_case_columns(read_source(self.spark, self.source_dir, name))
        if name == RATINGS_TABLE:
            df = select_rating_rows(df, self.rating_pattern)
        return df if name in BY_ORDER else spread(df)

    def _raw(self, name: str) -> DataFrame:
        return self.lake.read(RAW, name)

    def _read(self, layer: str, name: str) -> DataFrame:
        return self.lake.read(layer, name)

    def _build_stg_product(self) -> DataFrame:
        return staging.stg_product(self._raw("product"), self._raw("product_subcategory"),
                                   self._raw("product_category"), self._raw(RATINGS_TABLE),
                                   self.as_of)

    def _build_stg_salesperson(self) -> DataFrame:
        return staging.stg_salesperson(self._raw("sales_person"), self._raw("person"))

    def _build_stg_territory(self) -> DataFrame:
        return staging.stg_territory(self._raw("sales_territory"), self._raw("country_region"))

    def _build_stg_sales_order(self) -> DataFrame:
        return staging.stg_sales_order(self._raw("sales_order_header"),
                                       self._raw("sales_order_detail"))

    def _build_stg_date(self) -> DataFrame:
        return staging.stg_date(self._read(STAGING, "stg_sales_order"))

    def spine_bounds(self) -> tuple:
        """First and last spine day (None, None when the spine is empty)."""
        row = self._read(STAGING, "stg_date").agg(
            F.min("date_day").alias("s"), F.max("date_day").alias("e")).collect()[0]
        return row["s"], row["e"]

    def _build_stg_exchange_rate(self) -> DataFrame:
        start, end = self.spine_bounds()
        return staging.stg_exchange_rate(self._raw(LANDED_RATES), start, end, self.currency)

    def _build_dim_product(self) -> DataFrame:
        return marts.dim_product(self._read(STAGING, "stg_product"))

    def _build_dim_salesperson(self) -> DataFrame:
        return marts.dim_salesperson(self._read(STAGING, "stg_salesperson"),
                                     self._read(STAGING, "stg_territory"))

    def _build_dim_territory(self) -> DataFrame:
        return marts.dim_territory(self._read(STAGING, "stg_territory"))

    def _build_dim_date(self) -> DataFrame:
        return marts.dim_date(self._read(STAGING, "stg_date"))

    def _build_fact_sales(self) -> DataFrame:
        return marts.fact_sales(self._read(STAGING, "stg_sales_order"),
                                self._read(MAIN, "dim_date"),
                                self._read(STAGING, "stg_exchange_rate"))

    def _build_flat_sales(self) -> DataFrame:
        return marts.flat_sales(self._read(MAIN, "fact_sales"),
                                {name: self._read(MAIN, name) for name in marts.FLAT_ATTRIBUTES})

    def _build_fact_orders(self) -> DataFrame:
        header, detail = self._raw("sales_order_header"), self._raw("sales_order_detail")
        first, last = staging.shipped_headers(header).agg(
            F.min("order_date").cast("date"), F.max("order_date").cast("date")).first()
        rates = staging.stg_exchange_rate(self._raw(LANDED_RATES), first, last, self.currency)
        return marts.fact_orders(header, staging.stg_sales_order(header, detail), rates)

    def _build_sales_cube(self) -> DataFrame:
        return marts.sales_cube(self._read(MAIN, "flat_sales"))

    def _build_dim_salesperson_history(self) -> DataFrame:
        return history.dim_salesperson_history(self._raw("sales_person_load"), self._raw("person"),
                                               self._read(STAGING, "stg_territory"))

    # --- whole runs -------------------------------------------------------------

    def land_sources(self, force: bool = True) -> list[tuple[str, int]]:
        """Land the nine source tables (replacing earlier loads), several at a time."""
        rows = run_parallel([lambda t=t: self.ensure(RAW, t, force=force) for t in SOURCE_TABLES])
        return list(zip(SOURCE_TABLES, rows))

    def land_tables(self, tables: Mapping[str, DataFrame]) -> list[tuple[str, int]]:
        """Land ``tables``, such as those that ``extract_tables`` reads from a database."""
        rows = run_parallel([lambda t=t: self.publish(tables[t], RAW, t) for t in tables])
        return list(zip(tables, rows))

    def land_ratings(self, force: bool = True) -> int:
        return self.ensure(RAW, RATINGS_TABLE, force=force)

    def land_rates(self, force: bool = True) -> int:
        """Land the raw rate responses, then the parsed rates (failing on bad statuses)."""
        self.ensure(RAW, RATES_TABLE, force=force)
        return self.ensure(RAW, LANDED_RATES, force=force)

    def refresh_rates(self, currencies: DataFrame, transport: R.Transport | None = None,
                      start: str = R.DEFAULT_START, end: str = R.DEFAULT_END,
                      days: int = R.WINDOW_DAYS, wait: float = 2.0) -> DataFrame:
        """Ask the rate service for every window of ``currencies`` and land its rates.

        The answers are kept before they are read.  If a window stays without one
        (200, or 404 for no data), or one can't be read, the job fails and the
        rates landed before stay; the next run asks only for the windows that are
        still open.  ``wait`` is the time before a request is repeated first.
        Models built afterwards use the new rates until other responses arrive in
        the source folder.
        """
        windows = R.request_windows(currencies, start, end, days)
        kept = self.lake.read(RAW, OPEN_ANSWERS) if self.lake.has(RAW, OPEN_ANSWERS) else None
        if kept is not None:
            kept = kept.join(windows, R.WINDOW, "left_semi")
        answers = R.fetch_payloads(windows if kept is None else R.unanswered(windows, kept), transport,
                                   parallelism=PARALLEL_JOBS, wait=wait)
        self.lake.publish(answers if kept is None else R.latest_answers(kept, answers), RAW, OPEN_ANSWERS)
        answers = self.lake.read(RAW, OPEN_ANSWERS)
        R.check_statuses(answers)
        self.publish(answers, RAW, RATES_TABLE)
        self.publish(self._land(LANDED_RATES), RAW, LANDED_RATES)
        # The next refresh starts over.
        self.lake.publish(answers.limit(0), RAW, OPEN_ANSWERS)
        return self.lake.read(RAW, LANDED_RATES)

    def build_models(self, force: bool = True,
                     models: Sequence[str] = tuple(MODELS)) -> list[tuple[str, str, int]]:
        """Build models in dependency order; returns (model, layer, rows).

        Models of one dependency level are independent and run together.
        """
        raw = sorted({d for m in models for d in INPUTS.get((layer_of(m), m), []) if d[0] == RAW})
        run_parallel([lambda d=d: self.ensure(*d) for d in raw])
        rows: dict[str, int] = {}
        for group in dependency_levels(models):
            counts = run_parallel([lambda m=m: self.ensure(layer_of(m), m, force=force)
                                   for m in group])
            rows.update(zip(group, counts))
        return [(m, layer_of(m), rows[m]) for m in models]

    def model(self, name: str) -> DataFrame:
        return self.table(layer_of(name), name)

    def models(self) -> dict[str, DataFrame]:
        return {m: self.model(m) for m in MODELS}
