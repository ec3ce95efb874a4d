"""CLI entry point, run with ``python -m tillsight`` or passed as the script to ``spark-submit``."""

import sys

from tillsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
