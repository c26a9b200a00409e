"""``python -m tillroll.llm JOB --input FOLDER --output FOLDER`` runs one corpus job."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm.jobs import JOBS
from tillroll.session import build_session
from tillroll.sources.files import join_path
from tillroll.sources.outputs import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as a Parquet table at ``<output>/<job name>``."""
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to write the result into"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    writes_files = "output" in inspect.signature(args.job).parameters
    job_kwargs = {"output": join_path(args.output, "archives")} if writes_files else {}
    result = args.job(build_session(args.master), args.input, **job_kwargs)
    publish(result, args.output, args.job.__name__)


if __name__ == "__main__":
    main()
