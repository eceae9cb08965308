import sys

from cointrail.cli import main

sys.exit(main())
