"""Time arithmetic that is independent of the session time zone."""

from datetime import timedelta


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({micros_to_units(f'unix_micros({timestamp})', timedelta(days=1))}))"


def micros_between(start: str, end: str) -> str:
    """Return elapsed microseconds. Direct timestamp subtraction is affected by daylight-saving changes."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_to_units(microseconds: str, unit: timedelta) -> str:
    """Convert microseconds to a larger unit, rounding down."""
    return f"(({microseconds} - pmod({microseconds}, {to_micros(unit)})) div {to_micros(unit)})"
