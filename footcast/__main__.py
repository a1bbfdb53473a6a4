"""CLI entry point for ``python -m footcast`` and ``spark-submit footcast/__main__.py``."""

from footcast.cli import main

main()
