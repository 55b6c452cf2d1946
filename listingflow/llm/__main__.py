"""Run one corpus job by name: ``python -m listingflow.llm JOB --data FOLDER --output FOLDER``."""

from listingflow.cli import discover_jobs, main
from listingflow.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
