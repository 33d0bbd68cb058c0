import sys

from sheetpress.cli import main

sys.exit(main())
