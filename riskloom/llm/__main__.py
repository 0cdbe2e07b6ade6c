"""``python -m riskloom.llm``: CLI entry point for the built-in corpus queries."""

from riskloom.llm.command import run_command
from riskloom.llm.queries import QUERIES

if __name__ == "__main__":
    run_command("riskloom.llm", QUERIES)
