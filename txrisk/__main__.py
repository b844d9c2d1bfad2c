"""Run one job from the command line and write its result.

    python -m txrisk label_transactions /data/payments --out /data/out/labelled
    python -m txrisk amount_screen /data/payments --show 20
    python -m txrisk daily_ingest /data/payments --set table=/data/payments/by_date
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from txrisk.session import configure

MODULES = ["ingest", "screening", "serving", "simulation", "streams", "training", "risk", "cycle"]


def find_job(name: str):
    for module in MODULES:
        plan = importlib.import_module(f"txrisk.plans.{module}")
        job = getattr(plan, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example label_transactions")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a text parameter of the job, such as the folder of a table")
    args = parser.parse_args(argv)
    settings = dict(pair.split("=", 1) for pair in args.set)
    spark = configure(SparkSession.builder.appName(f"txrisk-{args.job}").getOrCreate())
    result = find_job(args.job)(spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
