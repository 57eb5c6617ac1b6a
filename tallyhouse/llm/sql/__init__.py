"""DuckDB reference queries for the exact corpus jobs, run against views named after the tables."""

from importlib.resources import files


def load_job_sql(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
