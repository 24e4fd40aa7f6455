"""DuckDB reference SQL for job outputs, stored in a ``sql`` folder next to the jobs.

The statements read views named after the input tables and use the default cutoff. They are used to
validate the jobs on data that fits on a single machine.
"""

from pathlib import Path


def _files() -> dict[str, Path]:
    return {
        file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_jobs_with_statements() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return list(_files())


def get_statement(job_name: str) -> str:
    """Return the reference SQL statement for a job."""
    return _files()[job_name].read_text(encoding="utf-8")
