"""Command-line interface: ``python -m quietbid.llm <report> TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quietbid.llm import queries
from quietbid.session import build_session

REPORTS = (
    queries.page_main_text,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.secret_scan,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.source_mix,
    queries.formatted_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quietbid.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument("tables", help="folder of <table>.parquet inputs")
        subparser.add_argument("output", help="a new Parquet folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
