"""CLI entry point for `python -m lotwise` and spark-submit."""

import sys

from lotwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
