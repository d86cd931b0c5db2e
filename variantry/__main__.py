"""Entry point for ``python -m variantry`` and ``spark-submit``."""

import sys

from variantry.cli import main

if __name__ == "__main__":
    sys.exit(main())
