"""Entry point for `python -m placeledger` and for spark-submit."""

import sys

from placeledger.cli import log_progress, main


def run() -> None:
    """Run the CLI with the command-line arguments, logging progress to stderr."""
    log_progress()
    sys.exit(main())


if __name__ == "__main__":
    run()
