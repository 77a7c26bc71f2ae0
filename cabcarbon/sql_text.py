"""Helpers for quoting identifiers and literals in Spark SQL."""


def identifier(name: str) -> str:
    """Quote a column, table or database name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(value: object) -> str:
    """Return ``str(value)`` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
