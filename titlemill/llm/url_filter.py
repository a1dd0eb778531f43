"""Classify URLs by host and path rules, falling back to a keyword blocklist."""

import re
import string
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from titlemill.llm.columns import AliasedInput
from titlemill.operators.tasks import ship_package

# Rules and terms are sent to every task, so their total count is capped.
MAX_ENTRIES = 1_000_000

# Keywords for adult, gambling, pharma and spam sites. One strict term is enough to block a URL. Soft terms also have
# legitimate uses, so each has a weight below 1, and a URL is blocked when its distinct soft terms sum to at least 1.
STRICT_TERMS = (
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "bets",
            "betting",
            "casino",
            "escort",
            "jackpot",
            "nude",
            "pills",
            "spam",
        ),
        0.75,
    ),
    **dict.fromkeys(
        (
            "ads",
            "bet",
            "crack",
            "dating",
            "loans",
            "payday",
            "poker",
            "sex",
            "slots",
            "track",
        ),
        0.5,
    ),
    **dict.fromkeys(
        ("bonus", "cheap", "farm", "free", "hot", "live", "win", "x"), 0.25
    ),
}

_TERMS_TYPE = pa.list_(pa.string())
_CLASSIFICATION_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_terms": _TERMS_TYPE,
        "soft_terms": _TERMS_TYPE,
        "soft_score": "float64",
    }
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    strict_terms: Iterable[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    *,
    url: str = "url",
) -> DataFrame:
    """Add a ``verdict`` (``allow`` or ``block``) and the reasons for it to each page, without a shuffle.

    ``host`` follows the first ``://`` and is ASCII-lowercased; ``path`` ends before ``?`` or ``#``. The
    longest matching ``rule`` takes precedence, with ties going to the longer host and then to a block rule.
    If no rule matches, term matching decides. Terms are matched against the full percent-decoded, lowercased
    URL and must not be adjacent to a letter, so ``essex`` does not match. The distinct matches are returned
    in ``strict_terms`` and ``soft_terms``, along with the ``soft_score``.

    Returns one row per input row, including duplicates. A null URL, or one without ``://``, has an empty host
    and path and falls back to term matching. URLs are not truncated. Empty input yields an empty result. Other
    columns pass through unless their name collides with an output column.
    """
    ship_package(pages.sparkSession)
    classifier = _UrlClassifier(list(rules), list(strict_terms), dict(soft_terms))

    @F.arrow_udf(from_arrow_type(_CLASSIFICATION_TYPE))
    def classify_urls(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(classifier, urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())
            ),
            _CLASSIFICATION_TYPE,
        )

    def extract_url_part(group: int) -> str:
        return f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"

    aliased = AliasedInput(pages, url=url)
    host = f"translate({extract_url_part(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    parsed_df = aliased.rows.selectExpr(
        "*", f"{host} AS host", f"{extract_url_part(2)} AS path"
    )
    classified_df = parsed_df.withColumn(
        "judgement", classify_urls(F.make_valid_utf8("url"), "host", "path")
    )
    result_columns = {name: f"judgement.{name}" for name in _CLASSIFICATION_TYPE.names}
    return aliased.restore(classified_df, host="host", path="path", **result_columns)


class _UrlClassifier:
    """URL classifier with rules indexed by host and an Aho-Corasick automaton that matches all terms in one pass."""

    def __init__(
        self,
        rules: list[UrlRule],
        strict_terms: list[str],
        soft_terms: dict[str, float],
    ):
        if len(rules) + len(strict_terms) + len(soft_terms) > MAX_ENTRIES:
            raise ValueError(f"More than {MAX_ENTRIES} rules and terms.")
        if any(rule.verdict not in ("allow", "block") for rule in rules):
            raise ValueError("A rule must allow or block.")
        if not all(0 < weight < 1 for weight in soft_terms.values()):
            raise ValueError("The weight of a soft term must lie between 0 and 1.")
        self._rules: dict[str, list[UrlRule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host.lower(), []).append(rule)
        self._longest_host = max(map(len, self._rules), default=0)
        self._strict = {term.lower() for term in strict_terms}
        self._weights = {term.lower(): weight for term, weight in soft_terms.items()}
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, url: str | None, host: str, path: str) -> tuple:
        terms = self._terms(unquote(url or "").lower())
        strict_matches = sorted(terms & self._strict)
        soft_matches = sorted(terms - self._strict)
        score = round(sum(map(self._weights.get, soft_matches)), 9)
        if rule := self._rule(host, path):
            return (
                rule.host + rule.path,
                rule.verdict,
                strict_matches,
                soft_matches,
                score,
            )
        return (
            None,
            "block" if strict_matches or score >= 1 else "allow",
            strict_matches,
            soft_matches,
            score,
        )

    def _rule(self, host: str, path: str) -> UrlRule | None:
        host_suffix = f".{host}"[-self._longest_host - 1 :]
        domains = (host_suffix[dot.end() :] for dot in re.finditer(r"\.", host_suffix))
        matching_rules = [
            rule
            for domain in domains
            for rule in self._rules.get(domain, ())
            if path.startswith(rule.path)
        ]
        return max(matching_rules, key=_precedence, default=None)

    def _terms(self, url: str) -> set[str]:
        padded = f" {url} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        return {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }


def _precedence(rule: UrlRule) -> tuple:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"
