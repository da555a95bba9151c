"""Command line: run one job over a table folder and write its result.

    python -m tollgate JOB ROOT OUT [--master local[*]] [--format parquet|json]

JOB is a job name such as ``device_entitlement`` or ``settle_webhooks`` (the
``*_job`` functions of the plan and streaming modules, without the suffix).
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ("tollgate.plans.entitlement", "tollgate.plans.billing", "tollgate.plans.checkout",
           "tollgate.plans.webhooks", "tollgate.plans.views", "tollgate.plans.maintenance",
           "tollgate.plans.reports", "tollgate.streaming.feeds")


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tollgate", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("root", help="folder holding <table>.parquet")
    ap.add_argument("out", help="folder to write the result to (must not exist)")
    ap.add_argument("--master", default=None, help="Spark master; default: the environment's")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tollgate-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = find_job(args.job)(spark, args.root)
    writer = df.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
