"""Entry point for ``python -m forecourt`` and for ``spark-submit``."""

import sys

from forecourt.cli import main

if __name__ == "__main__":
    sys.exit(main())
