"""Entry point for ``python -m twinsift`` and spark-submit."""

import sys

from twinsift.cli import main

sys.exit(main())
