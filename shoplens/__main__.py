"""Command-line runner for the batch jobs that need no text-model client.

    python -m shoplens profiles --tables DIR --period 2024-06-01 --out DIR
    python -m shoplens backfill --tables DIR --out DIR
    python -m shoplens publish  --tables DIR --period 2024-06-01 --out DIR
    python -m shoplens quality  --tables DIR --out DIR [--period 2024-06-01]

``--master`` sets the Spark master when the command is not run through
spark-submit. Outputs are Parquet tables (CSV exports for ``publish``).
"""

from __future__ import annotations

import argparse

from shoplens.plans import history, monthly, storage
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("job", choices=["profiles", "backfill", "publish", "quality"])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--period", help="reporting month, first day (profiles, publish)")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    if args.job in ("profiles", "publish") and not args.period:
        parser.error(f"{args.job} needs --period")

    spark = build_session(args.master)
    if args.job == "profiles":
        monthly.domain_profiles(spark, args.tables, args.period).write.mode("overwrite").parquet(args.out)
    elif args.job == "backfill":
        history.backfill_profiles(spark, args.tables, out_dir=args.out)
    elif args.job == "publish":
        storage.publish_month(spark, args.tables, args.period, out_dir=args.out)
    else:
        history.fact_anomalies(spark, args.tables).write.mode("overwrite").parquet(f"{args.out}/fact_anomalies")
        period = args.period or monthly.DEFAULT_PERIOD
        monthly.check_table(spark, args.tables, period).write.mode("overwrite").parquet(f"{args.out}/check_table")
    spark.stop()


if __name__ == "__main__":
    main()
