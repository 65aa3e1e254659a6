"""Run a job on a folder of training data and save its result as a new Parquet table."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gramfold.llm import queries
from gramfold.session import create_session
from gramfold.sources.filesystem import require_absent

Job = Callable[[SparkSession, str], DataFrame]

JOBS: tuple[Job, ...] = (
    queries.html_extraction,
    queries.quality_classifier,
    queries.lattice_likelihood,
    queries.personal_data,
    queries.exact_dedup,
    queries.near_dedup,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.byte_bpe,
    queries.hash_tree_sharding,
)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run the job selected by the command-line arguments and return the exit status."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result", required=True, help="where to write; it must not exist"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = create_session()
    try:
        require_absent(spark, args.result)
        args.job(spark, args.data_dir).write.parquet(args.result)
    except (OSError, ValueError) as error:
        print(f"gramfold: {error}", file=sys.stderr)
        return 1
    return 0
