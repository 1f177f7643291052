"""Entry point for ``python -m callsift`` and ``spark-submit``."""

import sys

from callsift.cli import main

sys.exit(main())
