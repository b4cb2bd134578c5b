"""Run with ``python -m snapdiff``, or pass this file to ``spark-submit``."""

import sys

from snapdiff.cli import main

if __name__ == "__main__":
    sys.exit(main())
