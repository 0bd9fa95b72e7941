"""Entry point for ``python -m classlens``."""

import sys

from classlens.cli import main

sys.exit(main())
