import sys

from latecast.cli import main

sys.exit(main())
