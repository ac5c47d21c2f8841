"""Entry point for `python -m vulnlake` and spark-submit."""

import sys

from vulnlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
