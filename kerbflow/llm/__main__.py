"""Run a ready-made corpus job and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from kerbflow.llm import queries
from kerbflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if job.__module__ == queries.__name__}
    parser = argparse.ArgumentParser(
        prog="python -m kerbflow.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the folder of corpus tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(f"kerbflow {args.job}"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
