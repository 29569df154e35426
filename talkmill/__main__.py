"""CLI entry point for ``python -m talkmill`` and ``spark-submit``."""

from talkmill.cli import main

main()
