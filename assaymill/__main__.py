"""CLI entry point: ``python -m assaymill``."""

import sys

from assaymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
