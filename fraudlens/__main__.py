"""CLI entry point. Run ``python -m fraudlens --help``, or pass this file to ``spark-submit``."""

import sys

from fraudlens.cli import main

sys.exit(main())
