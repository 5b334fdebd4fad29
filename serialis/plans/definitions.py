"""Reference DuckDB queries that define the expected output of the jobs.

The queries favour readability over performance, and the tests compare each job with its query.
Any query can use the CTEs defined in ``sql/common.sql``.
"""

from importlib.resources import files

_SQL_DIR = files("serialis.plans") / "sql"


def has_definition(job_name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    return f"{(_SQL_DIR / 'common.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def load_job_sql(job_name: str) -> str:
    """Load the job's reference query, which expects views named after the input tables."""
    return with_common_ctes((_SQL_DIR / f"{job_name}.sql").read_text("utf-8"))
