"""Command-line interface for the corpus jobs: ``python -m setsearch.llm <job> <data_dir> [options]``."""

from setsearch.cli import get_module_jobs, main
from setsearch.llm import queries

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
