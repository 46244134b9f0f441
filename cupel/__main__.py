"""Job entry point: run ``python -m cupel <command>``, or pass this file to ``spark-submit``."""

import sys

from cupel.cli import main

if __name__ == "__main__":
    sys.exit(main())
