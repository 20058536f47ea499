import sys

from hopstrata.cli import main

sys.exit(main())
