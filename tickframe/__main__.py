"""Entry point for `python -m tickframe` and spark-submit."""

import sys

from tickframe.cli import main

sys.exit(main())
