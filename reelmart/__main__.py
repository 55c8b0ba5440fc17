import sys

from reelmart.cli import main

sys.exit(main())
