"""The exact jobs stated once more in plain SQL for DuckDB, over views named after the feeds.

The statements favour being evidently right over being fast, and share no logic with the jobs.
"""

from importlib.resources import files

SHARED_SQL_FILE = "_shared.sql"


def list_sql_jobs() -> list[str]:
    names = (entry.name for entry in files(__package__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and name != SHARED_SQL_FILE
    )


def load_job_sql(job: str) -> str:
    """The job's complete SQL."""
    return with_shared_definitions(_read_sql_file(f"{job}.sql"))


def with_shared_definitions(query: str) -> str:
    """The query, preceded by the definitions of trusted transactions, current customers and the like."""
    return f"{_read_sql_file(SHARED_SQL_FILE)}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (files(__package__) / name).read_text(encoding="utf-8")
