"""CLI entry point for ``python -m trapcast`` and ``spark-submit``."""

import sys

from trapcast.cli import main

sys.exit(main())
