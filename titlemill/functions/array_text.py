"""Parse and serialise the array literals in legacy staging tables, such as ``{manager,"vp, sales"}``.

Elements are either unquoted or double-quoted. Inside quotes, a backslash escapes the next character.
An unquoted ``NULL`` is a null element.
"""

_ELEMENT = r'(?>"(?:[^"\\]+|\\.)*+"|[^{},"\\]+)'
_ARRAY = rf"\A\{{(?:{_ELEMENT}(?:,{_ELEMENT})*+)?+\}}\z"
_NEEDS_QUOTES = r'\A(?i:null)?\z|[{},"\\ \t-\r]'


def is_array_text(text: str) -> str:
    """Check whether the text is a complete, correctly quoted array literal."""
    return f"({text} RLIKE r'(?s){_ARRAY}')"


def from_array_text(text: str) -> str:
    """Parse an array literal, honouring quotes. Return null for null or malformed input."""
    elements = f"regexp_extract_all({text}, r'(?s){_ELEMENT}', 0)"
    value = r"""
        CASE
            WHEN startswith(element, '"') THEN regexp_replace(element, r'(?s)"|\\(.)', '$1')
            WHEN element != 'NULL' THEN element
        END"""
    return f"IF({is_array_text(text)}, transform({elements}, element -> {value}), NULL)"


def to_array_text(values: str) -> str:
    """Serialise a string array to a literal that round-trips through ``from_array_text``."""
    quoted = r"""concat('"', replace(replace(value, '\\', '\\\\'), '"', '\\"'), '"')"""
    needs_quotes = f"contains(value, ' ') OR value RLIKE r'{_NEEDS_QUOTES}'"
    elements = f"transform({values}, value -> IF({needs_quotes}, {quoted}, value))"
    return f"concat('{{', array_join({elements}, ',', 'NULL'), '}}')"


def split_at_commas(text: str) -> str:
    """Split an array literal as legacy loads did. Return an empty array for null input.

    This splits on every comma, even inside quotes, so ``{"vp, sales"}`` yields ``"vp"`` and
    ``" sales"``. Use it only to reproduce or audit those loads.
    """
    inner = f"btrim({text}, '{{}}')"
    return f"""IF({inner} != '', transform(split({inner}, ','), piece -> btrim(piece, '"')), array())"""
