"""Entry point for ``python -m dipscope`` and ``spark-submit``."""

import sys

from dipscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
