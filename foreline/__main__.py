"""Entry point for ``python -m foreline`` and ``spark-submit``."""

import sys

from foreline.cli import main

if __name__ == "__main__":
    sys.exit(main())
