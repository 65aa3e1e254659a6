"""The entry point for ``python -m gramfold.llm`` and spark-submit."""

import sys

from gramfold.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
