"""Exchange-rate ingestion: request windows, API fetches and flattening.

The rate API serves mid rates against the Polish zloty in windows of at
most 365 days.  Windows are generated as rows on executors, each window
is fetched by an executor task (never by a driver loop), the raw response
bodies are kept, and only then parsed into (date, currency, rate) rows.

The service fails at times.  A request is repeated after growing waits, and a
window that still has no answer is asked for again by the next run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.cleaning import norm_code

# Public table-A endpoint of the central bank's rate API, one currency per call.
RATE_API_URL = "https://api.nbp.pl/api/exchangerates/rates/A/{code}/{start}/{end}/?format=json"
DEFAULT_START = "2011-01-01"
DEFAULT_END = "2014-07-01"
WINDOW_DAYS = 365

RATE_BODY_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("rates", T.ArrayType(T.StructType([
        T.StructField("no", T.StringType()),
        T.StructField("effectiveDate", T.StringType()),
        T.StructField("mid", T.DecimalType(20, 10)),
    ]))),
])

WINDOW = ["currency", "window_start", "window_end"]
PAYLOAD_SCHEMA = ("currency string, window_start date, window_end date, "
                  "status int, fetched_at timestamp_ntz, body string, requests long")


# The status of a request that no service answered.
NO_ANSWER = 599


# Sends one request: (url, timeout in seconds) -> (status, body).
Transport = Callable[[str, float], tuple[int, str]]


class RateFetchError(RuntimeError):
    """A rate response with a status other than 200 or 404."""


def request_windows(currencies: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    days: int = WINDOW_DAYS, currency_col: str = "currency") -> DataFrame:
    """Consecutive inclusive windows of at most ``days`` days per currency.

    Each window ends ``days - 1`` days after its start or at ``end``; the
    next starts the day after.  The last day is always covered, even as a
    one-day window, and ``start`` after ``end`` gives no windows.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    n_windows = F.when(e < s, F.lit(0)).otherwise(
        F.floor(F.datediff(e, s) / F.lit(days)).cast("int") + 1)
    codes = currencies.select(norm_code(currency_col).alias("currency")).distinct()
    starts = codes.select(
        "currency",
        F.explode(F.when(n_windows > 0, F.sequence(F.lit(0), n_windows - 1))
                  .otherwise(F.array().cast("array<int>"))).alias("__i"))
    window_start = F.date_add(s, F.col("__i") * F.lit(days))
    return starts.select(
        "currency",
        window_start.alias("window_start"),
        F.least(F.date_add(window_start, days - 1), e).alias("window_end"),
    )


def fetch_payloads(windows: DataFrame, transport: Transport | None = None,
                   url_template: str = RATE_API_URL, timeout: float = 30.0,
                   parallelism: int | None = None, attempts: int = 3, wait: float = 2.0) -> DataFrame:
    """Ask the API for every window, on executors; returns the last raw response of each.

    ``transport(url, timeout) -> (status, body)`` performs a request; the
    default uses the standard library.  Windows are spread over
    ``parallelism`` tasks to cap the number of concurrent requests.  A
    request answered with 429 or 500 to 599, or not at all, is repeated, up to
    ``attempts`` requests; the first wait is ``wait`` seconds, each further one
    twice as long.  ``requests`` counts what was sent.
    Responses are returned whatever their status; ``check_statuses``
    decides which ones fail the job.
    """
    def standard_transport(url: str, wait: float) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=wait) as resp:
                return int(resp.status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", "replace")
        except OSError as err:
            return NO_ANSWER, str(err)

    send = transport or standard_transport

    # Runs on executors; it refers only to the standard library and pandas.
    def fetch(batches):
        import datetime as _dt
        import time

        import pandas as pd

        for batch in batches:
            rows = []
            for cur, ws, we in zip(batch["currency"], batch["window_start"], batch["window_end"]):
                url = url_template.format(code=str(cur).lower(), start=ws, end=we)
                for requests in range(1, attempts + 1):
                    if requests > 1:
                        time.sleep(wait * 2 ** (requests - 2))
                    status, body = send(url, timeout)
                    if status != 429 and not 500 <= status < 600:
                        break
                rows.append((cur, ws, we, status, _dt.datetime.now(), body, requests))
            yield pd.DataFrame(rows, columns=["currency", "window_start", "window_end",
                                              "status", "fetched_at", "body", "requests"])

    spread = windows.repartition(parallelism) if parallelism else windows
    return spread.mapInPandas(fetch, PAYLOAD_SCHEMA)


def unanswered(windows: DataFrame, answers: DataFrame) -> DataFrame:
    """The windows without a final answer (200 or 404) among earlier ``answers``."""
    return windows.join(answers.where(F.col("status").isin(200, 404)), WINDOW, "left_anti")


def latest_answers(*runs: DataFrame) -> DataFrame:
    """The last answer for every window over several runs, with all requests sent for it."""
    every = reduce(DataFrame.unionByName, runs)
    last = F.max_by(F.struct("status", "fetched_at", "body"), "fetched_at").alias("last")
    return (every.groupBy(*WINDOW).agg(last, F.sum("requests").alias("requests"))
            .select(*WINDOW, "last.*", "requests"))


def check_statuses(responses: DataFrame, status_col: str = "status") -> None:
    """Fail when any response has a status other than 200 (data) or 404 (no data)."""
    bad = responses.where(~F.col(status_col).isin(200, 404)).limit(1).collect()
    if bad:
        raise RateFetchError(f"rate response with status {bad[0][status_col]}")


def check_bodies(responses: DataFrame) -> None:
    """Fail when a response with status 200 has no readable list of rates, naming the request."""
    rates = F.from_json("body", RATE_BODY_SCHEMA)["rates"]
    bad = (responses.where((F.col("status") == 200) & rates.isNull())
           .select("currency", "window_start", "window_end").limit(1).collect())
    if bad:
        raise RateFetchError("unreadable rates for {currency} from {window_start} to {window_end}"
                             .format(**bad[0].asDict()))


def flatten_rates(responses: DataFrame, currency_col: str = "currency",
                  status_col: str = "status", body_col: str = "body") -> DataFrame:
    """One (date, currency, rate) row per published mid rate of a 200 response.

    The currency is the requested code trimmed and upper-cased; the rate
    is the mid rate as a decimal with four places (NULL when null).
    Responses with status 404 carry no data.  Repeated elements across
    responses are all kept.
    """
    ok = responses.where(F.col(status_col) == 200)
    parsed = ok.select(norm_code(currency_col).alias("currency"),
                       F.from_json(F.col(body_col), RATE_BODY_SCHEMA).alias("__b"))
    items = parsed.select("currency", F.explode(F.col("__b.rates")).alias("__r"))
    return items.select(
        F.to_date(F.col("__r.effectiveDate"), "yyyy-MM-dd").alias("date"),
        F.col("currency"),
        F.col("__r.mid").cast("decimal(10,4)").alias("rate"),
    )


def currencies_of(responses: DataFrame, currency_col: str = "currency") -> DataFrame:
    """Distinct requested currency codes, trimmed and upper-cased."""
    return responses.select(norm_code(currency_col).alias("currency")).distinct()


def windows_for(spark: SparkSession, currencies: Sequence[str], **kwargs) -> DataFrame:
    """Request windows for an explicit list of currency codes."""
    codes = spark.createDataFrame([(c,) for c in currencies], "currency string")
    return request_windows(codes, **kwargs)


def rates_by_window(answers: DataFrame) -> DataFrame:
    """How each window was answered: status, requests sent and rates received."""
    received = F.size(F.from_json("body", RATE_BODY_SCHEMA)["rates"])
    rates = F.when(F.col("status") == 200, received).otherwise(0).cast("long")
    return answers.select(*WINDOW, "status", "requests", rates.alias("rates"))
