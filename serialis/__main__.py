"""Entry point for ``python -m serialis``."""

import sys

from serialis.cli import main

sys.exit(main())
