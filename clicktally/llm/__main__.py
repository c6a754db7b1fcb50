"""Text preprocessing CLI entry point for ``python -m clicktally.llm`` and ``spark-submit``."""

import sys

from clicktally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
