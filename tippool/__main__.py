"""CLI entry point: ``python -m tippool`` or ``spark-submit tippool/__main__.py``."""

import sys

from tippool.cli import main

if __name__ == "__main__":
    sys.exit(main())
