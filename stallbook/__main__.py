"""CLI entry point: ``python -m stallbook`` or ``spark-submit stallbook/__main__.py``."""

from stallbook.cli import main

main()
