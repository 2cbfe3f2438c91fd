"""Command line: run one corpus operator over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlake.llm import queries
from ledgerlake.session import build_session

JOBS = {
    "urls": queries.url_verdicts,
    "extract": queries.page_texts,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_scan,
    "near-duplicates": queries.near_duplicate_groups,
    "tokens": queries.token_counts,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
    "neighbours": queries.nearest_neighbours,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="ledgerlake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "corpus",
        help="folder that holds documents, labels, pages or embeddings as NAME.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
