"""DuckDB SQL reference implementations of the queries with their default settings. Not designed to scale."""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Build a single SQL statement over the input tables. Files listed in a ``-- uses:`` line become CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (files("formline.queries") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    ctes = {}
    for dependency in " ".join(re.findall(r"(?m)^-- uses: (.*)$", sql)).split():
        ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
