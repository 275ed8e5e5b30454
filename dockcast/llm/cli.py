"""Run a corpus job on a directory of input tables and write the result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockcast.llm import queries
from dockcast.session import get_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.warc_revisits,
    queries.top_k_search,
    queries.quality_classifier,
    queries.embedding_near_dedup,
    queries.source_mix,
    queries.license_scan,
    queries.bpe_round_trip,
    queries.simhash_near_dedup,
    queries.line_dedup,
    queries.substring_dedup,
)


def main(jobs: Sequence[Job] = JOBS, arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder of the input tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="a folder that does not exist yet",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(arguments)
    args.job(get_session(), args.data).write.parquet(args.output)
