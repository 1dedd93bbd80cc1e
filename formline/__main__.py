"""Run a query from the command line: ``python -m formline --help``."""

import sys

from formline.cli import main

if __name__ == "__main__":
    sys.exit(main())
