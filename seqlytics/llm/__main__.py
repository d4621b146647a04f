"""Run a corpus query from the command line."""

from seqlytics.cli import collect_jobs, main
from seqlytics.llm import queries

if __name__ == "__main__":
    main(jobs=collect_jobs([queries]))
