"""CLI entry point for ``python -m carelane`` and ``spark-submit``."""

import sys

from carelane.cli import main

sys.exit(main())
