import sys

from riglake.cli import main

sys.exit(main())
