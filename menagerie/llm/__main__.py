"""CLI entry point for the text operators: ``python -m menagerie.llm list`` or ``run <job> <data_dir>``."""

from menagerie.cli import main
from menagerie.llm.queries import JOBS

main(jobs=JOBS)
