"""CLI entry point for ``python -m orderpulse`` and ``spark-submit``."""

from orderpulse.cli import main

if __name__ == "__main__":
    main()
