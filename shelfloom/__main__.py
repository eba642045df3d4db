"""Entry point for ``python -m shelfloom`` and application file for ``spark-submit``."""

import sys

from shelfloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
