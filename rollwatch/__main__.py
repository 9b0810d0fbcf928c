"""Entry point for ``python -m rollwatch`` and for ``spark-submit``."""

import sys

from rollwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
