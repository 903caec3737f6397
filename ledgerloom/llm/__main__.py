"""Entry point for ``python -m ledgerloom.llm`` and ``spark-submit``."""

from ledgerloom.cli import main
from ledgerloom.llm.commands import COMMANDS

if __name__ == "__main__":
    main(functions=COMMANDS)
