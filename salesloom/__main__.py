import sys

from salesloom.cli import main

sys.exit(main())
