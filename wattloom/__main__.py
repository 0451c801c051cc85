"""Entry point for ``python -m wattloom`` and ``spark-submit``."""

import sys

from wattloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
