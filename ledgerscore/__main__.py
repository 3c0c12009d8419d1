"""CLI entry point for ``python -m ledgerscore`` and ``spark-submit``."""

import sys

from ledgerscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
