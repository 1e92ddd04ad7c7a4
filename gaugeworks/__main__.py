"""CLI entry point for ``python -m gaugeworks`` and ``spark-submit``."""

import sys

from gaugeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
