"""Entry point for `python -m snapdelta` and for spark-submit."""

import sys

from snapdelta.cli import main

sys.exit(main())
