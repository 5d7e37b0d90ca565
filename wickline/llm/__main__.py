"""CLI for the corpus jobs: `python -m wickline.llm <job> --data <tables> --output <folder>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickline.llm.jobs import JOBS
from wickline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job on a directory of input tables and write the result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m wickline.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and pages, each as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--cores",
        help="run on this many cores of this machine; leave out under spark-submit",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.cores)
    jobs_by_name[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
