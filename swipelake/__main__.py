"""Entry point for ``python -m swipelake`` and for spark-submit."""

import sys

from swipelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
