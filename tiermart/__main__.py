"""CLI entry point for `python -m tiermart` and spark-submit."""

import sys

from tiermart.cli import main

if __name__ == "__main__":
    sys.exit(main())
