"""Parse a column of CSV text into records and fields.

Spark's CSV source requires one schema for all files in a read, but each input file has its own
header. These expressions support any number of columns, so one job can process any number of files.

Dialect: fields are comma-delimited; records end with LF, CRLF or CR; a leading byte-order mark and
lines containing only spaces and tabs are skipped. A double quote at the start of a field opens a
quoted section, which may contain commas, line breaks and escaped quotes (``""``). Any other quote
is literal.

Possessive quantifiers keep matching linear and prevent stack overflows on long values.
"""

_QUOTED_PREFIX = r'"(?:[^"]+|"")*+'
_QUOTED = rf'{_QUOTED_PREFIX}"?+'
_FIELD = rf"(?>(?:{_QUOTED})?[^,\r\n]*)"
_RECORD = rf'(?:{_QUOTED})?+(?:[^"\r\n]+|(?<=,){_QUOTED}|")*+'
_NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({_RECORD})"
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD}[,\r\n])*+{_QUOTED_PREFIX}\z"
# Matches a quoted field's opening quote, an escaped quote, or the closing quote and any trailing text.
_QUOTING = r'(?s)\A"|"("|.*)'
_QUOTE = "'\"'"


def csv_records(text: str) -> str:
    """Split CSV text into raw records, without line terminators."""
    return f"regexp_extract_all({text}, r'{_NEXT_RECORD}', 1)"


def first_record(text: str) -> str:
    """Return the first raw CSV record, or null if there is none."""
    return f"nullif(regexp_extract({text}, r'{_NEXT_RECORD}', 1), '')"


def ends_inside_quotes(text: str) -> str:
    """Check whether the text ends inside a quoted field. It must start at a record boundary."""
    return f"(contains({text}, {_QUOTE}) AND {text} RLIKE r'{_ENDS_INSIDE_QUOTES}')"


def csv_fields(record: str) -> str:
    """Split a record into unquoted field values."""
    value = f"IF(startswith(field, {_QUOTE}), regexp_replace(field, r'{_QUOTING}', '$1'), field)"
    unquoted = f"transform({_raw_fields(record)}, field -> {value})"
    return f"IF(contains({record}, {_QUOTE}), {unquoted}, split({record}, ','))"


def has_more_fields_than(record: str, max_fields: str) -> str:
    """Check whether a record exceeds ``max_fields`` fields, parsing it only if it has enough commas."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"({comma_count} >= {max_fields} AND size({_raw_fields(record)}) > {max_fields})"


def _raw_fields(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"
