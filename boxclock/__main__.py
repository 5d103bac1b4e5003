"""Run the CLI with ``python -m boxclock``."""

import sys

from boxclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
