"""DuckDB reference SQL that the tests use to verify query results.

`sql/<name>.sql` holds the reference SQL for the query of that name. It can select from the input
tables and, by name, from other files in that folder. The placeholder `${name, part=other}` expands
to the full statement for `name`, with relation `other` substituted for `part`.
"""

import re
from collections.abc import Mapping
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBQUERY_PLACEHOLDER = re.compile(r"\$\{([^}]+)\}")


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for `name`."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build the SQL for `name`, inlining dependencies as CTEs so it needs only the input tables."""
    ctes = {
        cte_name: f"SELECT * FROM {relation}"
        for cte_name, relation in (overrides or {}).items()
    }

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in _RELATION.findall(sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = _SUBQUERY_PLACEHOLDER.sub(_expand_placeholder, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _expand_placeholder(match: re.Match) -> str:
    name, *overrides = (item.strip() for item in match[1].split(","))
    return build_statement(name, dict(item.split("=") for item in overrides))
