"""The entry point for ``python -m gramfold`` and spark-submit."""

import sys

from gramfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
