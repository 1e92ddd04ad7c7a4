"""Run one corpus report on the tables of a data folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeworks.llm import plans
from gaugeworks.session import build_session, local_tuning

_REPORTS = {
    "exact-duplicates": plans.exact_duplicate_groups,
    "licenses": plans.license_report,
    "mix": plans.source_mix,
    "near-duplicates": plans.near_duplicate_classes,
    "packing": plans.packing_layout,
    "quality": plans.quality_verdicts,
    "secrets": plans.secret_report,
    "tokens": plans.token_totals,
    "toxicity": plans.toxicity_report,
    "urls": plans.url_verdicts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the report."""
    parser = ArgumentParser(prog="python -m gaugeworks.llm", description=__doc__)
    parser.add_argument("report", choices=_REPORTS)
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and pages tables"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"gaugeworks {args.report}"
    )
    with local_tuning(spark):
        _REPORTS[args.report](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
