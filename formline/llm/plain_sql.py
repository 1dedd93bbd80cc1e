"""Reference implementations of selected corpus queries in DuckDB SQL, not optimized for scale."""

from importlib.resources import files


def plain_sql(name: str) -> str:
    """Load the named SQL statement, which queries the ``documents`` table."""
    return (files("formline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
