"""CLI entry point for ``python -m slotmill`` and ``spark-submit``."""

from slotmill.cli import main

main()
