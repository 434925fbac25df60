"""Command line for the scheduled levy jobs.

    python -m levyrecon daily    --tables DIR --out DIR [--run-date YYYY-MM-DD]
    python -m levyrecon backfill --tables DIR --out DIR --start YYYY-MM-DD --end YYYY-MM-DD
    python -m levyrecon ingest   --ledger PATH --out DIR

The same module works under spark-submit; the cluster's settings (master, checkpoint folder)
come from the submit command. A failing step raises and the process exits non-zero.
"""

from __future__ import annotations

import argparse

from levyrecon.functions.dates import RunDates, yesterday
from levyrecon.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="levyrecon", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    daily = jobs.add_parser("daily", help="write the four daily outputs for one run date")
    daily.add_argument("--tables", required=True, help="folder with the seven input tables")
    daily.add_argument("--out", required=True, help="folder of the output tables")
    daily.add_argument("--run-date", default=None, help="run date (default: yesterday)")

    backfill = jobs.add_parser("backfill", help="run the daily job for a range, resumably")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--start", required=True)
    backfill.add_argument("--end", required=True)
    backfill.add_argument("--chunk-days", type=int, default=31)
    backfill.add_argument("--keep-reference", action="store_true", help="do not redo finished days when account, branch or customer tables have changed")

    ingest = jobs.add_parser("ingest", help="store a delivered ledger by day, quarantining bad legs")
    ingest.add_argument("--ledger", required=True, help="delivered ledger (Parquet)")
    ingest.add_argument("--out", required=True, help="folder for the store and the quarantine")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"levyrecon-{args.job}")
    from levyrecon.plans import daily
    from levyrecon.sources.ledger_store import ingest_ledger
    from levyrecon.sources.tables import LevyInputs, day_stores

    if args.job == "daily":
        inputs = LevyInputs.from_dir(spark, args.tables)
        run_date = args.run_date or yesterday()
        daily.daily_levy_run(inputs, args.out, run_date).show(truncate=False)
    elif args.job == "backfill":
        inputs = LevyInputs.from_dir(spark, args.tables)
        days = RunDates.of(args.start, args.end)
        summary = daily.levy_backfill(
            inputs,
            days,
            args.out,
            chunk_days=args.chunk_days,
            stores=day_stores(spark, args.tables),
            keep_reference=args.keep_reference,
        )
        print(f"category summary rows: {summary.count()}")
    else:
        stored = ingest_ledger(
            spark, args.ledger, f"{args.out}/ledger", f"{args.out}/ledger_quarantine"
        )
        print(f"stored legs: {stored.count()}")


if __name__ == "__main__":
    main()
