"""Entry point for ``python -m placemart`` and for ``spark-submit``."""

import sys

from placemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
