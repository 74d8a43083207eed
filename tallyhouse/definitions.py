"""Reference SQL for each job's result, stored in a ``sql`` directory next to the job's code.

The queries use the DuckDB dialect and refer to tables by name. They are written for clarity rather
than scale, and the tests validate each job's output against its reference query.
"""

from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL for every job that has one, keyed by job name."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
