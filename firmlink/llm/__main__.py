"""CLI entry point for ``python -m firmlink.llm``, with one subcommand per text job."""

from firmlink.catalog import discover_jobs
from firmlink.cli import main
from firmlink.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
