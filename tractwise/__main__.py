"""CLI entry point for ``python -m tractwise`` and ``spark-submit tractwise/__main__.py``."""

import sys

from tractwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
