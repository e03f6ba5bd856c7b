"""CLI entry point for ``python -m tarmac`` and ``spark-submit``."""

import sys

from tarmac.cli import main

sys.exit(main())
