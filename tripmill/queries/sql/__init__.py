"""DuckDB reference SQL that the tests compare query results against.

Each query's SQL file sits next to its code and expresses the same logic without optimizing for
scale. It can reference the shared CTEs in this directory and the tables in a data directory.
"""

from pathlib import Path

_FOLDER = Path(__file__).parent

# Listed in dependency order.
_SHARED_CTES = (
    "bronze",
    "enriched",
    "trips",
    "hourly",
    "surge",
    "calendar",
    "csv_fields",
)


def read_shared_cte(name: str) -> str:
    """Return the SQL for a shared CTE."""
    return (_FOLDER / f"{name}.sql").read_text()


def build_statement(query: str, **extra_ctes: str) -> str:
    """Build a standalone SQL statement from the shared CTEs, any ``extra_ctes`` and ``query``."""
    ctes = {**{name: read_shared_cte(name) for name in _SHARED_CTES}, **extra_ctes}
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Return the full SQL statement for every query that has one, keyed by query name."""
    files = sorted(
        file for file in _FOLDER.parent.glob("*/*.sql") if file.parent != _FOLDER
    )
    return {file.stem: build_statement(file.read_text()) for file in files}
