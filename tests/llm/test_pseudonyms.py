"""Pseudonyms keep format, validity and links. All personal data and secrets here are made up for the tests."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_python_stage,
    with_conflicting_columns,
)
from tests.support import rows
from titlemill.llm.pseudonyms import pseudonymise

SECRET = "made up for the test"
VALID_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3400 000000 00009",
    ],
    "iban": ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"],
    "ssn": ["078-05-1120", "665-99-9999", "899-01-0001"],
    "phone": [
        "+1 (555) 555-0100",
        "(555) 555-0100",
        "555.555.0100",
        "+15555550100",
        "+49 30 5550100",
    ],
    "ip": ["192.0.2.1", "0.0.0.0", "255.255.99.10"],
    "date": ["2024-02-29", "1900/01/01", "31.12.2099", "02/29/2024"],
    "email": ["Ann.Lee+news@example.com", "éric.78@mail3.example.org"],
}
INVALID_VALUES = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "000-12-3456",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "2023-02-29",
    "2024-13-01",
    "1899-12-31",
    "x4111111111111111",
    "0.4111111111111111",
    "Version 2.0 of 12345",
    "0123456789abcdef" * 2,
]


def pseudonymise_texts(
    spark, texts: list[str], secret: str = SECRET, **options
) -> list[str]:
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    return [row.text for row in sorted(pseudonymise(docs, secret, **options).collect())]


def layout(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(card: str) -> bool:
    digits = re.findall("[0-9]", card)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + n % 2), 10)) for n, digit in enumerate(digits))
        % 10
        == 0
    )


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    cases = [(kind, value) for kind, values in VALID_VALUES.items() for value in values]
    docs = documents(
        spark, [(n, f"[{value}]!", kind) for n, (kind, value) in enumerate(cases)]
    )
    result = pseudonymise(docs, SECRET)
    assert not has_python_stage(result)
    for (kind, value), row in zip(cases, sorted(result.collect())):
        pseudonym = row.text[1:-2]
        assert (row.pseudonym_kinds, row.n_pseudonyms) == ([kind], 1)
        assert pseudonym != value and layout(pseudonym) == layout(value)
        compact = pseudonym.replace(" ", "")
        assert kind != "card" or passes_luhn(pseudonym) and pseudonym[0] == value[0]
        assert kind != "ip" or ipaddress.ip_address(pseudonym)
        assert (
            kind != "iban"
            or int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
            == 1
        )
    assert rows(
        pseudonymise(result, SECRET, inverse=True).select(docs.columns)
    ) == rows(docs)


def test_ignores_invalid_values_clean_text_and_keys_without_context(spark):
    key = "0123456789abcdef" * 2
    *unchanged, assignment = pseudonymise_texts(
        spark, [*INVALID_VALUES, generate_text(1, 300), f'token = "{key}"']
    )
    assert unchanged == [*INVALID_VALUES, generate_text(1, 300)]
    assert re.fullmatch('token = "[0-9a-f]{32}"', assignment) and key not in assignment


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_secret(
    spark,
):
    cards = ["4111111111111111 4111111111111111", "4111 1111 1111 1111"]
    phones = ["+1 (555) 555-0100", "555-555-0100"]
    emails = ["ann@example.com", "ANN@Example.com"]
    date_formats = {
        "2021-03-05T10:00": "%Y-%m-%dT10:00",
        "5.3.2021": "%d.%m.%Y",
        "March 5, 2021": "%B %d, %Y",
    }
    date_formats |= {"5 Mar 2021": "%d %b %Y", "03/05/2021": "%m/%d/%Y"}
    texts = [*cards, *phones, *emails, *date_formats]
    result = dict(zip(texts, pseudonymise_texts(spark, texts)))
    assert result[cards[0]].split() == [result[cards[1]].replace(" ", "")] * 2
    assert len({re.sub("[^0-9]", "", result[phone])[-10:] for phone in phones}) == 1
    assert len({result[email].lower() for email in emails}) == 1
    assert (
        len(
            {
                datetime.strptime(result[date_str], pattern)
                for date_str, pattern in date_formats.items()
            }
        )
        == 1
    )
    assert not set(pseudonymise_texts(spark, texts, "another made-up secret")) & set(
        result.values()
    )


def test_pseudonyms_do_not_collide(spark):
    ips = [".".join(f"{n:04d}") for n in range(10_000)]
    dates = [str(date(1999, 1, 1) + timedelta(days=n)) for n in range(3000)]
    new_ips, new_dates = (
        text.split()
        for text in pseudonymise_texts(spark, [" ".join(ips), " ".join(dates)])
    )
    assert sorted(new_ips) == ips and sum(a == b for a, b in zip(ips, new_ips)) < 10
    assert len(set(map(date.fromisoformat, new_dates))) == len(dates)


def test_slash_separated_dates_preserve_day_month_order_and_round_trip(spark):
    days = [date(2023, 1, 1) + timedelta(days=n) for n in range(731)]
    originals = [f"{day:%m/%d/%Y}" for day in days] + [
        f"{day:%d/%m/%Y}" for day in days if day.day > 12
    ]
    (text,) = pseudonymise_texts(spark, [" ".join(originals)])
    assert [int(value[:2]) > 12 for value in text.split()] == [
        int(value[:2]) > 12 for value in originals
    ]
    assert pseudonymise_texts(spark, [text], inverse=True) == [" ".join(originals)]


def test_raises_when_date_cycle_walking_exceeds_max_steps(spark, monkeypatch):
    monkeypatch.setattr("titlemill.llm.pseudonyms.MAX_DATE_STEPS", 1)
    with pytest.raises(PySparkException, match="another secret"):
        pseudonymise_texts(
            spark, [" ".join(f"2024-01-{day:02d}" for day in range(1, 32))]
        )


def test_detects_valid_value_inside_longer_invalid_match(spark):
    templates = {
        "4111 1111 1111 1111": "Paid in 2024 {} by card",
        "5500-0000-0000-0004": "1999 2000 {} 2001",
        "BE68 5390 0754 7034": "Send it to {} ASAP",
        "ES91 2100 0418 4502 0005 1332": "{} 250 EUR",
    }
    texts = [template.format(value) for value, template in templates.items()]
    expected = [
        template.format(pseudonym)
        for template, pseudonym in zip(
            templates.values(), pseudonymise_texts(spark, list(templates))
        )
    ]
    assert pseudonymise_texts(spark, texts) == expected and not set(expected) & set(
        texts
    )

    adjacent_values = ["4111 1111 1111 1111", "5500 0000 0000 0004", "2024-05-01"]
    *individual, combined = pseudonymise_texts(
        spark, [*adjacent_values, " ".join(adjacent_values)]
    )
    assert combined == " ".join(individual)


def test_detects_cards_at_any_offset_in_digit_group_sequence(spark):
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004"]
    # Any candidate that includes a padding group fails the Luhn check.
    templates = [
        f"{'0003 ' * offset}{{}}{' 0003' * 9}" for offset in (*range(9), 50_001)
    ]
    templates += ["0003 {} {} 0003", "4111 1111 1111 1112 {}", " ".join(["0003"] * 10)]
    docs = documents(
        spark,
        [(n, template.format(*cards), None) for n, template in enumerate(templates)],
    )
    pseudonyms = pseudonymise_texts(spark, cards)
    assert [
        (row.text, row.pseudonym_kinds)
        for row in sorted(pseudonymise(docs, SECRET).collect())
    ] == [
        (template.format(*pseudonyms), ["card"] * template.count("{}"))
        for template in templates
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(7, 50_000)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (10, f"{long_text} 4111111111111111", "a")]
    )
    result = pseudonymise(
        with_conflicting_columns(docs, "matches", "found", "N_Pseudonyms"), SECRET
    )
    assert result.columns == [
        *docs.columns,
        "matches",
        "found",
        "n_pseudonyms",
        "pseudonym_kinds",
    ]
    unchanged = [(*row, "clash", "clash", 0, []) for row in EDGE_CASE_ROWS]
    ((_, text, *_),) = rows(result) - rows(unchanged)
    assert (
        result.count() == len(EDGE_CASE_ROWS) + 1
        and text.startswith(long_text)
        and "4111111111111111" not in text
    )
    assert pseudonymise(documents(spark, []), SECRET).isEmpty()
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(docs, "")
