"""Quote and escape untrusted identifiers and values for use in SQL."""


def sql_name(*parts: str) -> str:
    """Build a quoted, qualified identifier. Each part may contain dots or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_text(value: str) -> str:
    """Build an escaped string literal for expressions and view definitions, where parameters cannot be bound."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
