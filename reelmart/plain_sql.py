"""DuckDB reference queries that the tests compare job output against.

A job's query is ``sql/<job>.sql`` in its package. A first line ``-- uses: a, b`` declares other
queries that it reads as tables. The queries are written for clarity rather than performance.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"-- uses: (.+)\n")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build the named query over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        header = _USES_DIRECTIVE_PATTERN.match(sql)
        for dependency in header[1].split(", ") if header else ():
            add_cte(dependency)
        ctes[cte_name] = _USES_DIRECTIVE_PATTERN.sub("", sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
