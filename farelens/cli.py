"""Command-line entry point for the file-to-file jobs.

    spark-submit --py-files farelens.zip farelens/cli.py top-taxis <input> <output>

Each subcommand reads trip text files (plain or bzip2; a file, folder or glob),
runs one job and saves its report under <output>, failing if it exists. The
session comes from spark-submit's configuration.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from farelens.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farelens", description="Taxi-trip report jobs")
    sub = p.add_subparsers(dest="job", required=True)
    for name, help_text in [
        ("top-taxis", "taxis with the most distinct drivers"),
        ("top-drivers-per-minute", "drivers by money per minute (sum, or --agg mean)"),
        ("best-hour", "pickup hour with the highest surcharge per mile"),
        ("payment-mix", "card share per hour (payment_by_hour/) and overall"),
        ("driver-efficiency", "drivers by money per mile (mean, or --agg halving)"),
        ("tip-summary", "mean, median and quartiles of the tip"),
        ("outliers", "largest IQR outliers (tip_stats/)"),
        ("ingest", "typed trips and malformed-line quarantine as Parquet"),
    ]:
        cmd = sub.add_parser(name, help=help_text)
        cmd.add_argument("input")
        cmd.add_argument("output")
        if name in ("top-drivers-per-minute", "driver-efficiency"):
            cmd.add_argument("--agg", default="sum" if name == "top-drivers-per-minute" else "mean")
        if name == "outliers":
            cmd.add_argument("--column", default="total_amount")
            cmd.add_argument("--exact", action="store_true")
    return p


def run(spark: SparkSession, argv) -> None:
    args = _parser().parse_args(argv)
    if args.job == "top-taxis":
        jobs.top_taxis_job(spark, args.input, args.output)
    elif args.job == "top-drivers-per-minute":
        jobs.top_drivers_per_minute_job(spark, args.input, args.output, agg_name=args.agg)
    elif args.job == "best-hour":
        jobs.best_hour_job(spark, args.input, args.output)
    elif args.job == "payment-mix":
        _, overall = jobs.payment_mix_job(spark, args.input, args.output)
        row = overall.collect()[0]
        print(f"Cash: {row.cash_pct:.2f}%, Card: {row.card_pct:.2f}%" if row.card_pct is not None else "No trips")
    elif args.job == "driver-efficiency":
        jobs.driver_efficiency_job(spark, args.input, args.output, agg_name=args.agg)
    elif args.job == "tip-summary":
        jobs.tip_summary_job(spark, args.input, args.output)
    elif args.job == "outliers":
        jobs.outlier_job(spark, args.input, args.output, col=args.column, exact=args.exact)
    elif args.job == "ingest":
        jobs.ingest_job(spark, args.input, f"{args.output}/trips", f"{args.output}/quarantine",
                        f"{args.output}/pickup_hour_defects")


def main(argv=None) -> int:
    spark = SparkSession.builder.appName("farelens").getOrCreate()
    try:
        run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
