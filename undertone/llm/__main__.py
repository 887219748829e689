"""Entry point for running the corpus commands with ``python -m undertone.llm`` or ``spark-submit``."""

from undertone.cli import main
from undertone.llm.commands import COMMANDS

if __name__ == "__main__":
    main(offered=COMMANDS)
