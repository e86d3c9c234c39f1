"""CLI entry point for ``python -m marketloom`` and ``spark-submit``."""

from marketloom.cli import main

if __name__ == "__main__":
    main()
