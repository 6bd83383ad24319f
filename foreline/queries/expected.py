"""Reference SQL for the expected query results, in DuckDB's dialect."""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def expected_sql(name: str) -> str:
    """Build a self-contained query over the source tables from ``sql/<name>.sql``.

    Other files declared as dependencies in a ``-- uses:`` line are included recursively as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
