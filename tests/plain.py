"""Pure-Python reference implementations of cell cleaning and CSV parsing, used to verify Spark results."""

import re

from titlemill.functions.text import MISSING_MARKERS


def is_missing(cell: str | None) -> bool:
    return cell is None or cell in MISSING_MARKERS


def clean_title(cell: str | None) -> str:
    cleaned = (
        "" if is_missing(cell) else re.sub(r"[^a-z0-9\s]", "", cell.lower().strip())
    )
    return cleaned if cleaned.strip() else "no data"


def valid_count(cell: str | None) -> int | None:
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", (cell or "").strip())
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def related_list(cells: list[str | None]) -> list[str]:
    return [cell.strip().lower() for cell in cells if not is_missing(cell)]


def read_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character, returning the records and whether it ends in an unclosed quote."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char in text.removeprefix("\ufeff"):
        if state != "quoted" and char in "\r\n":
            if raw_record.strip(" \t"):
                records.append(fields)
            fields, raw_record, state = [""], "", "start"
            continue
        raw_record += char
        if char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    if raw_record.strip(" \t"):
        records.append(fields)
    return records, state == "quoted"
