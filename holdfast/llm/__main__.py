"""Command-line entry point for the corpus jobs: ``python -m holdfast.llm --help``."""

import inspect
import sys

from holdfast.cli import main
from holdfast.llm import jobs

COMMANDS = dict(
    inspect.getmembers(
        jobs, lambda job: inspect.isfunction(job) and job.__module__ == jobs.__name__
    )
)

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
