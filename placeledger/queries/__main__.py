"""Run one ready-made job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from placeledger.cli import log_progress
from placeledger.queries.catalog import discover_jobs
from placeledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, and write its result as Parquet or print its first rows."""
    jobs = discover_jobs()
    job_summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        "python -m placeledger.queries",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="path or URI of the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result; without it, print a preview"
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    log_progress()
    main()
