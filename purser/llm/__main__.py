"""Command-line entry point for the corpus queries: `python -m purser.llm --help`."""

from purser.cli import main
from purser.llm.queries import QUERIES

if __name__ == "__main__":
    main(queries={query.__name__: query for query in QUERIES})
