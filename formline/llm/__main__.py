"""Entry point for ``python -m formline.llm``, which exposes each corpus query as a CLI command."""

import sys

from formline.cli import main
from formline.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
