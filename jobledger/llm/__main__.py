"""CLI entry point for the corpus jobs: `python -m jobledger.llm JOB --data-dir FOLDER [options]`."""

from jobledger.cli import main
from jobledger.jobs import get_module_jobs
from jobledger.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
