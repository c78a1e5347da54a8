import sys

from reeltally.cli import main

sys.exit(main())
