"""Reference SQL queries that define the expected job results.

Each job with an exact result has a ``.sql`` file of the same name alongside it. The query defines
the result for the job's default arguments in DuckDB SQL, written for clarity rather than scale.
Tests compare job output against these queries; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_job_sql(job_name: str) -> str:
    """Load the reference SQL query for ``job_name``."""
    sql_path = next(_PACKAGE_DIR.rglob(f"{job_name}.sql"), None)
    if sql_path is None:
        raise LookupError(f"no SQL defines {job_name!r}")
    return with_shared_views(sql_path.read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Wrap ``query`` in a single statement that also defines the views in ``shared_views.sql``."""
    views_sql = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{query}\n)"
