"""Reference SQL for the queries, written in DuckDB's dialect against views of the input tables.

The files live in ``sql/`` directories next to the code and favour clarity over scalability. The tests compare the Spark
jobs against them. In a file, ``${offers}`` refers to the result of ``offers.sql``, and ``${sets:kit_candidates}`` to
the result of ``sets.sql`` with ``kit_candidates`` as its ``${input}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\$\{(\w+)(?::(\w+))?\}")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Render the SQL statement for ``name``, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def register_cte(sql_name: str, input_name: str | None = None) -> str:
        alias = f"{sql_name}_of_{input_name}" if input_name else f"all_{sql_name}"
        if alias not in ctes:
            sql = (
                _SQL_FILES[sql_name]
                .read_text(encoding="utf-8")
                .replace("${input}", f"${{{input_name}}}")
            )
            ctes[alias] = _PLACEHOLDER.sub(
                lambda match: register_cte(*match.groups()), sql
            )
        return alias

    result_alias = register_cte(name)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {result_alias}"
