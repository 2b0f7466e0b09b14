"""Metric plans over the stored tables and the jobs that run them.

``sql/`` holds, for many jobs, a plain SQL statement of the same result over
the same tables (registered as views under their table names). The test
suite runs those statements in DuckDB as an independent check of the Spark
plans.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of a job's result, or None when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
