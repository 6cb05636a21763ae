"""Command-line interface for the end-to-end job: ``python -m ebbtide --help``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ebbtide.plans.end_to_end import Start, run
from ebbtide.plans.queries import score_delivery
from ebbtide.session import build_session
from ebbtide.settings import COHORT, Settings
from ebbtide.sources.store import MODELING, SCORING

STAGES_BY_PART = {"all": (MODELING, SCORING), "train": (MODELING,), "score": (SCORING,)}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="ebbtide", description="Train, score and monitor churn."
    )
    parser.add_argument(
        "job", choices=STAGES_BY_PART, help="'score' includes monitoring"
    )
    parser.add_argument("--root", required=True, help="folder of the stored layers")
    parser.add_argument("--csv-root", help="folder of the eight <dataset>.csv sources")
    parser.add_argument(
        "--settings", type=Path, help="JSON file that overrides default settings"
    )
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    parser.add_argument(
        "--start",
        choices=[step.name.lower() for step in Start],
        default=Start.INGESTION.name.lower(),
        help="first step to run; the results of earlier steps are read from the root",
    )
    cohort_group = parser.add_mutually_exclusive_group()
    cohort_group.add_argument(
        "--monthly",
        action="store_true",
        help="score the newest possible cohort and the newest one with a known outcome",
    )
    cohort_group.add_argument(
        "--cohorts",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="YYYYmm range to score",
    )
    cohort_group.add_argument(
        "--delivery",
        help="folder of Parquet tables with new and late rows: load it, then score as --monthly",
    )
    parser.add_argument(
        "--model", help="saved model for --delivery; by default the root's own"
    )
    args = parser.parse_args(argv)
    if args.delivery and args.job != "score":
        parser.error("--delivery goes with the job 'score'")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    overrides = json.loads(args.settings.read_text()) if args.settings else {}
    if args.cohorts:
        overrides["scoring_start"], overrides["scoring_end"] = args.cohorts
    spark = SparkSession.getActiveSession() or build_session()
    root = args.root
    run_date = args.run_date
    settings = Settings.from_dict(overrides)
    if args.delivery:
        scores_df = score_delivery(
            spark, args.delivery, root, args.model, run_date, settings
        )
        summary_df = scores_df.groupBy(COHORT).count()
    else:
        start = Start[args.start.upper()]
        stages = STAGES_BY_PART[args.job]
        summary_df = run(
            spark, root, run_date, args.csv_root, settings, stages, start, args.monthly
        )
    summary_df.orderBy(COHORT).show(truncate=False)


if __name__ == "__main__":
    main()
