"""Load the DuckDB reference SQL stored in the ``sql`` folder next to each query.

The statements favour readability over speed, and tests compare their results with the Spark jobs.
A statement can reference any file in ``plans/sql`` by name, as if it were a table. For queries
that use random sampling, the statement returns only the deterministic columns.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent
_SHARED_SQL_FILES = {
    file.stem: file for file in (_PACKAGE_ROOT / "plans" / "sql").glob("*.sql")
}


def _collect_shared_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
        if name in _SHARED_SQL_FILES and name not in ctes:
            definition = _SHARED_SQL_FILES[name].read_text(encoding="utf-8")
            _collect_shared_ctes(definition, ctes)
            ctes[name] = definition


def load_statement(package: str, name: str, root: Path = _PACKAGE_ROOT) -> str:
    """Load ``<root>/<package>/sql/<name>.sql``, adding shared CTEs so it depends only on the raw tables."""
    sql = (root / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    _collect_shared_ctes(sql, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{definition})" for cte_name, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
