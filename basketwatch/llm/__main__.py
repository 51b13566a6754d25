"""Run a corpus job: ``python -m basketwatch.llm JOB --input FOLDER``."""

import sys

from basketwatch.cli import main
from basketwatch.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
