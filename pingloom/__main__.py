"""Entry point for ``python -m pingloom`` and ``spark-submit``."""

from pingloom.cli import main

main()
