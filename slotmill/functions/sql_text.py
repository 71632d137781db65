"""Quoting for identifiers and literals in SQL expressions."""

from collections.abc import Collection


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string. Dollar signs are escaped so that Spark does not substitute ``${...}`` variables."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in_sql(value: str, choices: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate over string literals. Unlike a join, it can be pushed down to the scan."""
    return (
        f"{value} IN ({', '.join(map(literal, sorted(choices)))})"
        if choices
        else "false"
    )
