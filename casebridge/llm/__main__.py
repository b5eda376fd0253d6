"""Command-line entry point for the corpus jobs."""

from casebridge import cli
from casebridge.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
