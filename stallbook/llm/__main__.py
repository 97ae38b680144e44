"""Run one corpus job on a folder of tables, and write its result as Parquet to a new folder."""

import argparse
import inspect
import json
from collections.abc import Sequence

from stallbook.llm.jobs import JOBS
from stallbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stallbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary.replace("%", "%%")
        )
        job_parser.add_argument("--input", required=True, help="folder of the tables")
        job_parser.add_argument("--output", required=True, help="folder of the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    args.job(spark, args.input).write.parquet(args.output)
    print(json.dumps({"rows": spark.read.parquet(args.output).count()}))


if __name__ == "__main__":
    main()
