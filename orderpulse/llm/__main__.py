"""CLI entry point for the corpus jobs."""

from orderpulse.cli import main
from orderpulse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
