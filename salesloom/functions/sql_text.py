"""Quoting for identifiers and literals interpolated into Spark SQL expressions."""


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
