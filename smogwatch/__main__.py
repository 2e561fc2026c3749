"""Command line: run a report over a table folder, or a scheduled job over a store.

    python -m smogwatch report day_over_day --tables <dir> [--as-of <ts>] [--out <path>]
    python -m smogwatch poll --store <root> --locations <path> --landing <root> --api-url <url>
    python -m smogwatch backfill --store <root> --locations <path> --api-url <url>
    python -m smogwatch alert --store <root> [--alerts <path>]
    python -m smogwatch maintenance --store <root> --rollup <root>
    python -m smogwatch refresh --store <root> --rollup <root> [--day <date>]
    python -m smogwatch validate --store <root>

Every command takes ``--as-of <ts>`` in UTC and otherwise uses the current time.
The API key is read from the environment variable ``AQI_API_KEY``.

On a cluster, submit ``smogwatch/__main__.py`` with ``spark-submit`` and the
package on ``--py-files``.  A report is printed, or written as Parquet to a
new folder ``--out``.  The session runs without the web UI.  Jobs run in strict mode and exit non-zero
when a check fails, after their writes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from pyspark.sql import SparkSession

from smogwatch.plans import jobs, runs
from smogwatch.sources.fetch import HttpTransport

#: Options that each job needs besides ``--store``.
JOBS = {
    "poll": ["locations", "landing", "api-url"],
    "backfill": ["locations", "api-url"],
    "alert": [],
    "maintenance": ["rollup"],
    "refresh": ["rollup"],
    "validate": [],
}


def _report_names() -> list[str]:
    return sorted(n for n, f in vars(runs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == runs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of tables")
    rep.add_argument("name", choices=_report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--as-of")
    rep.add_argument("--out")
    for name, needed in JOBS.items():
        job = sub.add_parser(name)
        job.add_argument("--as-of")
        for option in ("store", *needed):
            job.add_argument(f"--{option}", required=True)
        if name == "refresh":
            job.add_argument("--day")
        if name == "alert":
            job.add_argument("--alerts")
    args = parser.parse_args(argv)
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    transport = HttpTransport(os.environ.get("AQI_API_KEY"))

    spark = (SparkSession.builder.appName(f"smogwatch-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    try:
        if args.command == "report":
            fn = getattr(runs, args.name)
            kwargs = {"as_of": as_of} if "as_of" in inspect.signature(fn).parameters else {}
            df = fn(spark, args.tables, **kwargs)
            if args.out:
                df.write.mode("errorifexists").parquet(args.out)
            else:
                df.show(50, truncate=False)
        elif args.command == "maintenance":
            jobs.maintenance_day(spark, args.store, args.rollup, as_of).show(truncate=False)
        elif args.command == "refresh":
            jobs.refresh_daily_avg(spark, args.store, args.rollup, args.day or as_of).show(50, truncate=False)
        elif args.command == "validate":
            jobs.validate_and_clean(spark, args.store, as_of).show(truncate=False)
        elif args.command == "alert":
            jobs.alert_gate(spark, args.store, as_of, alerts_path=args.alerts).show(truncate=False)
        elif args.command == "poll":
            jobs.poll(spark, args.locations, args.landing, args.store, as_of, transport, args.api_url).show(50, truncate=False)
        elif args.command == "backfill":
            jobs.backfill_live(spark, args.locations, args.store, as_of, transport, base_url=args.api_url).show(50, truncate=False)
    except jobs.CheckFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
