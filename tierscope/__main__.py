"""Command line: run the build, a report, or a streaming job.

    python -m tierscope build  --source DIR --out DIR [--method multistart|exact|mllib|sampled]
    python -m tierscope report NAME --source DIR [--out DIR] [--show N]
    python -m tierscope stream JOB --payments DIR --source DIR --out DIR
    python -m tierscope reports

Outside a cluster (no master set) a local session is used.  ``report`` writes
the result as Parquet with ``--out`` (a new folder), otherwise prints rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tierscope.plans import build, reports
from tierscope.session import configure, local_session, work_folder
from tierscope.sources.extracts import load_extracts
from tierscope.streaming import jobs
from tierscope.streaming import payments as payment_stream

STREAM_JOBS = {
    "fact_append": jobs.start_fact_append,
    "revenue_by_state": jobs.start_revenue_by_state,
    "kpi_totals": jobs.start_kpi_totals,
    "customer_features_upsert": jobs.start_customer_features_upsert,
    "loyalty_split": jobs.start_loyalty_split,
}


def report_names() -> list[str]:
    """Every report of :mod:`tierscope.plans.reports` taking (session, source folder)."""
    helpers = {"extracts", "base", "fitted_segments", "person_table", "segmented", "labelled_persons",
               "segment_frame", "elbow_rows"}
    return sorted(n for n, f in vars(reports).items()
                  if callable(f) and getattr(f, "__module__", "") == reports.__name__
                  and not n.startswith("_") and n not in helpers)


def session() -> SparkSession:
    """The cluster session spark-submit asked for, or a local one when run directly."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return configure(active)
    master = SparkConf().get("spark.master", "local[*]")
    if master.startswith("local"):
        return local_session()
    return configure(SparkSession.builder.getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build and store the segmented fact table")
    b.add_argument("--source", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    b.add_argument("--method", default="multistart", choices=["multistart", "exact", "mllib", "sampled"])
    r = sub.add_parser("report", help="run one report")
    r.add_argument("name", choices=report_names())
    r.add_argument("--source", required=True)
    r.add_argument("--out")
    r.add_argument("--show", type=int, default=50)
    s = sub.add_parser("stream", help="run a streaming job until stopped")
    s.add_argument("job", choices=sorted(STREAM_JOBS))
    s.add_argument("--payments", required=True, help="folder where payment files land")
    s.add_argument("--source", required=True, help="folder with the order and account extracts")
    s.add_argument("--out", required=True)
    s.add_argument("--state-partitions", type=int)
    sub.add_parser("reports", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(report_names()))
        return 0
    spark = session()
    if args.command == "build":
        result = build.run_build(spark, args.source, args.out, fmt=args.format, method=args.method)
        print(result.fact_version)
    elif args.command == "report":
        df = getattr(reports, args.name)(spark, args.source)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        ex = load_extracts(spark, args.source)
        orders = payment_stream.snapshot_order_accounts(spark, ex, work_folder(spark, "order-accounts"))
        stream = payment_stream.read_payment_stream(spark, args.payments)
        base = payment_stream.stream_base_rows(stream, orders)
        query = STREAM_JOBS[args.job](base, f"{args.out}/table", f"{args.out}/checkpoint",
                                      state_partitions=args.state_partitions)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
