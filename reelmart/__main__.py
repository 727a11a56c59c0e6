"""Entry point for ``python -m reelmart`` and ``spark-submit reelmart/__main__.py``."""

import sys

from reelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
