"""Rules go first, then the vocabulary. All URLs are made up for the tests."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows
from titlemill.llm.queries import URL_RULES
from titlemill.llm.url_filter import UrlRule, filter_urls


def create_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/Casino-Win?x#y",
            "www.example.net",
            "/en/Casino-Win",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "https://example.com/de/#top",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("https://example.com/de", "example.com", "/de", None, "allow"),
        ("https://example.net?next=http://a.org/fr/", "example.net", "", None, "allow"),
        ("https://example.planet/", "example.planet", "/", None, "allow"),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "ftp://xxx.ÉXAMPLE.org/fr/a\nb",
            "xxx.Éxample.org",
            "/fr/a\nb",
            "org/fr/",
            "allow",
        ),
        ("http://xxx.example.org/en/", "xxx.example.org", "/en/", None, "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("example.net/xxx", "", "", None, "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = filter_urls(create_pages_df(spark, [case[0] for case in cases]), URL_RULES)
    assert rows(result.select("url", "host", "path", "rule", "verdict")) == rows(cases)


def test_blocks_on_whole_word_match_of_one_strict_or_multiple_distinct_soft_terms(
    spark,
):
    cases = [
        ("http://example.com/Viagra24", "block", ["viagra"], [], 0.0),
        ("http://example.com/v%69agra", "block", ["viagra"], [], 0.0),
        ("http://specialist.essex.example.com/alphabets/écasino", "allow", [], [], 0.0),
        ("http://casino.example.com/casino/casino", "allow", [], ["casino"], 0.75),
        ("http://casino-win.example.com/", "block", [], ["casino", "win"], 1.0),
        (
            "http://example.com/free_live+hot",
            "allow",
            [],
            ["free", "hot", "live"],
            0.75,
        ),
        (
            "http://example.com/" + "a." * 100_000 + "?q=poker&slots",
            "block",
            [],
            ["poker", "slots"],
            1.0,
        ),
    ]
    assert rows(
        filter_urls(create_pages_df(spark, [case[0] for case in cases])).drop(
            "host", "path", "rule"
        )
    ) == rows(cases)


def test_handles_tied_rules_conflicting_columns_and_empty_input(spark):
    rules = [
        UrlRule("block", "org", "/abc"),
        UrlRule("allow", "ab.org"),
        UrlRule("allow", "c"),
        UrlRule("block", "c"),
    ]
    input_df = with_conflicting_columns(
        create_pages_df(spark, ["x://ab.org/abc", "x://c/"]),
        "judgement",
        "Verdict",
        "host",
    )
    result = filter_urls(input_df, rules, strict_terms=[], soft_terms={})
    assert rows(result.select("judgement", "rule", "verdict")) == rows(
        [("clash", "ab.org/", "allow"), ("clash", "c/", "block")]
    )
    assert filter_urls(create_pages_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="between 0 and 1"):
        filter_urls(input_df, soft_terms={"casino": 1})
