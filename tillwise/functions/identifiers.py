"""Identifier quoting for Spark SQL."""


def quoted(*parts: str) -> str:
    """Quote a column or table name whose parts may contain spaces, dots or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
