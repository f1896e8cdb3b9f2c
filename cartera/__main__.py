"""Run the daily report batch: ``python -m cartera --tables DIR [--as-of DATE] [--output ROOT]``.

Writes each report under ``<output>/as_of=<date>``, prints the manifest
(report, status, rows, path) and exits with status 1 unless every report is
``ok``, so a scheduler can alert on the run.
"""

from __future__ import annotations

import argparse
import sys

from cartera.functions.dates import resolve_as_of
from cartera.jobs.reports import default_batch
from cartera.plans.reports import STATUS_OK, run_batch
from cartera.session import build_session, output_root


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the batch and return the exit status."""
    parser = argparse.ArgumentParser(prog="cartera", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--as-of", default=None, help="report date, YYYY-MM-DD (default: today)")
    parser.add_argument("--output", default=None, help="root folder of the report outputs")
    parser.add_argument("--master", default=None, help="Spark master (default: from the launcher)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name="cartera-daily-reports")
    day = resolve_as_of(args.as_of)
    root = (args.output or f"{output_root(spark)}/daily") + f"/as_of={day.isoformat()}"
    specs, shared = default_batch(spark, args.tables, root)
    try:
        manifest, outcomes = run_batch(spark, specs, day)
        manifest.show(truncate=False)
        for outcome in outcomes:
            if outcome.reason:
                print(f"{outcome.report}: {outcome.status}, transform {outcome.hook}: {outcome.reason}")
    finally:
        shared.release()
    return 0 if all(o.status == STATUS_OK for o in outcomes) else 1


if __name__ == "__main__":
    sys.exit(main())
