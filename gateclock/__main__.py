"""CLI entry point. Run `python -m gateclock`, or pass this file to spark-submit."""

import sys

from gateclock.cli import main

sys.exit(main())
