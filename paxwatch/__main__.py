"""CLI entry point for ``python -m paxwatch`` and ``spark-submit``."""

import sys

from paxwatch.cli import main

sys.exit(main())
