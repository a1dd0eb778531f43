"""Clean and parse raw cells into titles, counts and lists of related titles.

These expressions run on every input cell, and most cells are already clean, so the expensive ones
start with a cheap fast-path check.
"""

from string import ascii_lowercase, digits

from titlemill.functions.quoting import sql_text

# Unicode whitespace code points, plus the separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for low, high in _WHITE_SPACE_RANGES for c in range(low, high + 1)
)

# Missing-value markers written by spreadsheets and data tools. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder for records without a usable title.
NO_DATA = "no data"

# Java matches a character class of enumerated ASCII characters in one step, but checks ranges and other
# characters sequentially. Keeping rare whitespace out of the class makes these patterns ten times as fast.
_ALPHANUMERIC = ascii_lowercase + digits
_PUNCTUATION = sql_text(f"[^{_ALPHANUMERIC} ](?<![{WHITE_SPACE}])")
_WHITE_SPACE_RUN = sql_text(f"[{WHITE_SPACE}]+")
_ALREADY_NORMALISED = sql_text(rf"\A[{_ALPHANUMERIC}](?>[{_ALPHANUMERIC} ]*)(?<! )\z")
_WHOLE_NUMBER = sql_text(r"\A[+-]?\d++(?:\.0)?\z")
_MISSING_MARKERS_SQL = ", ".join(map(sql_text, MISSING_MARKERS))


def trim_white_space(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{_starts_with_visible_ascii(text)} AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"
    return f"IF({is_trimmed}, {text}, btrim({text}, {sql_text(WHITE_SPACE)}))"


def normalise_text(text: str) -> str:
    """Trim and lowercase the text. Related titles are stored in this form."""
    return f"lower({trim_white_space(text)})"


def collapse_white_space(text: str) -> str:
    """Trim the text and collapse consecutive whitespace into a single space."""
    is_normalised = f"{text} RLIKE {_ALREADY_NORMALISED} AND NOT contains({text}, '  ')"
    return f"IF({is_normalised}, {text}, trim(regexp_replace({text}, {_WHITE_SPACE_RUN}, ' ')))"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return f"(NOT {_starts_with_visible_ascii(text)} AND btrim({text}, {sql_text(WHITE_SPACE)}) = '')"


def is_present(cell: str) -> str:
    """Check that a raw cell is neither null nor a missing-value marker."""
    return f"({cell} IS NOT NULL AND {cell} NOT IN ({_MISSING_MARKERS_SQL}))"


def title_key(text: str) -> str:
    """Normalise a title to a key of a-z, 0-9 and whitespace. Return null if the result is blank.

    Accented letters are dropped, not transliterated. Punctuation is removed after trimming, so
    ``"! Foo"`` becomes ``" foo"``. Existing warehouse keys were generated this way, and trimming again
    would prevent new rows from matching them.
    """
    lowered = f"lower({text})"
    return f"""
        CASE
            WHEN {lowered} RLIKE {_ALREADY_NORMALISED} THEN {lowered}
            WHEN {lowered} RLIKE '[{_ALPHANUMERIC}]' THEN regexp_replace({normalise_text(text)}, {_PUNCTUATION}, '')
        END"""


def clean_title(cell: str) -> str:
    """Return the key for a raw title cell, or ``NO_DATA`` if it is missing or blank after cleaning."""
    return f"coalesce(IF({is_present(cell)}, {title_key(cell)}, NULL), '{NO_DATA}')"


def tidy_title(cell: str) -> str:
    """Apply ``clean_title``, then trim any whitespace left at either end by removing punctuation."""
    return f"btrim({clean_title(cell)}, {sql_text(WHITE_SPACE)})"


def parse_count(cell: str) -> str:
    """Parse a cell such as ``" 158"``, ``"-3"`` or ``"158.0"`` as a 32-bit integer. Return null if invalid."""
    number = trim_white_space(cell)
    return f"IF({number} RLIKE {_WHOLE_NUMBER}, try_cast(substring_index({number}, '.', 1) AS int), NULL)"


def clean_related_list(cells: str, list_mask: str | None = None) -> str:
    """Drop missing values from an array of raw cells, then trim and lowercase the rest.

    ``list_mask`` is a boolean array selecting the cells that belong to the list; by default all do.
    """
    is_list_cell = f"get({list_mask}, n)" if list_mask else "true"
    list_cells = (
        f"filter({cells}, (cell, n) -> {is_present('cell')} AND {is_list_cell})"
    )
    return f"transform({list_cells}, cell -> {normalise_text('cell')})"


def words(text: str) -> str:
    """Extract the distinct, lowercased alphanumeric tokens from the text."""
    return rf"array_distinct(regexp_extract_all(lower({text}), r'\p{{javaLetterOrDigit}}+', 0))"


def _starts_with_visible_ascii(text: str) -> str:
    """Return true only if the first character is printable, non-space ASCII."""
    return f"({text} >= '!' AND {text} <= '~')"
