"""``python -m kitroom.llm JOB ...`` runs a corpus job, with its parameters as options."""

from kitroom.cli import discover_jobs, main
from kitroom.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
