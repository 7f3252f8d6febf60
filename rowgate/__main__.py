"""``python -m rowgate``: run a batch job from the command line."""

import sys

from rowgate.cli import main

sys.exit(main())
