"""Entry point for ``python -m affinity`` and for ``spark-submit``."""

import sys

from affinity.cli import main

if __name__ == "__main__":
    sys.exit(main())
