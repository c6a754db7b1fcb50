"""CLI entry point for ``python -m clicktally`` and ``spark-submit``."""

import sys

from clicktally.cli import main

if __name__ == "__main__":
    sys.exit(main())
