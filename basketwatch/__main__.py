"""Entry point for ``python -m basketwatch JOB --input FOLDER`` and ``spark-submit``."""

import sys

from basketwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
