"""CLI entry point for ``python -m spend_outcomes`` and ``spark-submit``."""

import sys

from spend_outcomes.cli import main

if __name__ == "__main__":
    sys.exit(main())
