"""Run one job from the command line.

    python -m ledgerstar full_refresh /data/sales_snapshot
    python -m ledgerstar sales_by_month /data/sales_snapshot --show 20
    python -m ledgerstar --list

Every job in ``ledgerstar.plans.queries`` and the streaming jobs can be
named.  The job's rows are counted (or shown with ``--show``); landing,
build and streaming jobs publish their tables as a side effect.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerstar.plans import queries
from ledgerstar.session import build_session
from ledgerstar.streaming import incremental, orders, rates


def jobs() -> dict:
    found = {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
             if fn.__module__ == queries.__name__ and not name.startswith("_")}
    found.update({
        "streaming_fact_sales": orders.streaming_fact_sales,
        "streaming_daily_territory_revenue": orders.streaming_daily_territory_revenue,
        "streaming_rate_updates": rates.streaming_rate_updates,
        "refresh_fact": incremental.refresh_fact,
        "incremental_fact_merge": incremental.incremental_fact_merge,
        "restate_fact_for_revised_rates": incremental.restate_fact_for_revised_rates,
    })
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerstar", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.source_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
