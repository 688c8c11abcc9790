"""Entry point for ``python -m farelane`` and ``spark-submit``."""

from farelane.cli import main

main()
