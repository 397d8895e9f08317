"""Entry point for ``python -m floodpulse`` and for ``spark-submit``."""

import sys

from floodpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
