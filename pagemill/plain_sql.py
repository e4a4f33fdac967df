"""DuckDB reference implementations of the queries that can be expressed in SQL.

The statements define each query's expected result and are not optimised for scale. The tests
compare the Spark jobs against them. Each is stored in the `sql` directory next to its query, and
`sql/shared` contains the views used by multiple statements.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
# In dependency order: later views may reference earlier ones.
_SHARED_VIEWS = (
    "bill_facts",
    "dated_steps",
    "sheet_values",
    "sheet_keywords",
    "search_hits",
)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def plain_sql(query_name: str) -> str:
    """Return a query's SQL, with the shared views it depends on included as CTEs."""
    (path,) = _PACKAGE.glob(f"*/sql/{query_name}.sql")
    statement = path.read_text(encoding="utf-8")
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", statement):
            definition = (_PACKAGE / "plans/sql/shared" / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            statement = (
                f"WITH {view} AS (\n{definition})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
