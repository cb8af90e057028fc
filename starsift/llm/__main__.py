"""CLI entry point for the training data jobs: ``python -m starsift.llm JOB TABLES [options]``."""

from starsift.cli import main
from starsift.jobs import discover_jobs
from starsift.llm import queries

if __name__ == "__main__":
    main(
        jobs=discover_jobs(queries),
        purpose="Preparing text for language-model training.",
    )
