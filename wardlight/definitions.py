"""Reference SQL for each job's result, written in DuckDB's dialect against views of the raw extracts.

The queries live in a ``sql`` directory next to each job's code. They favor clarity over scalability, and the
tests compare the Spark jobs' output against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_CURATED_RECORDS_SQL_PATH = _PACKAGE_DIR / "plans" / "sql" / "curated_records.sql"


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have reference SQL."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path != _CURATED_RECORDS_SQL_PATH
    )


def build_curated_query(query: str) -> str:
    """Prefix ``query`` with the ``patients``, ``claims``, ``encounters``, ``stays`` and ``summary`` CTEs."""
    return f"{_CURATED_RECORDS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL that defines the expected result of ``run_<job_name>``."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{job_name}.sql")
    return build_curated_query(path.read_text(encoding="utf-8"))
