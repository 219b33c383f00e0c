"""Command line: run one job into Parquet, or refresh the whole warehouse.

    python -m salesmart list
    python -m salesmart run monthly_revenue --exports /data/exports --out /data/out/monthly_revenue
    python -m salesmart refresh --exports /data/exports --warehouse /data/warehouse
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import jobs, warehouse
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--exports", required=True, help="folder holding <name>.parquet per export")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    refresh = sub.add_parser("refresh", help="refresh every warehouse layer")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--ingested-at", default=None, help="ingestion time stamped on raw rows")
    for p in (run, refresh):
        p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master) if args.master else build_session_from_submit()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.exports).write.mode("overwrite").parquet(args.out)
    else:
        import datetime as dt
        stamp = args.ingested_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        warehouse.refresh_warehouse(spark, args.exports, args.warehouse, stamp).show(100, truncate=False)
    return 0


def build_session_from_submit():
    """The session ``spark-submit`` configured, with the settings the jobs rely on."""
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


if __name__ == "__main__":
    sys.exit(main())
