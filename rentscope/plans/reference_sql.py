"""Load the DuckDB reference queries stored alongside the jobs, each named after the result it computes."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def load_reference_sql(name: str) -> str:
    """Return the query in ``<name>.sql``, recursively expanding each ``{{other}}`` placeholder into a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
