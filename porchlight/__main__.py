"""CLI entry point for `python -m porchlight` and spark-submit."""

import sys

from porchlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
