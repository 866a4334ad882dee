"""CLI entry point for ``python -m lapsebook``."""

import sys

from lapsebook.cli import main

sys.exit(main())
