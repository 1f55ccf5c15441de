"""Run one corpus job on a directory of tables and write its result."""

import argparse
from collections.abc import Sequence

from tallyframe.llm.jobs import JOBS
from tallyframe.runtime import build_session
from tallyframe.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and print the first rows of its result."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tallyframe.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the result is stored under the job's name",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    Store(spark, options.output).replace(
        options.job, jobs[options.job](spark, options.data)
    ).show(truncate=40)


if __name__ == "__main__":
    main()
