import sys

from revlens.cli import main

sys.exit(main())
