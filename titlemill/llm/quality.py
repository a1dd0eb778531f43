"""Line-level quality filtering: remove non-prose lines, then flag documents that lost too much text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from titlemill.functions.arrays import let
from titlemill.llm.columns import (
    SPACE,
    AliasedInput,
    has_word,
    split_lines,
    join_lines,
    word_count,
    split_into_words,
)
from titlemill.operators.tuning import with_pushdown_barrier

SYMBOLS = "#*$%&|<>"
# Terminal punctuation in Latin, Arabic, Indic and East Asian scripts, plus any closing quotes and brackets.
SENTENCE_END = r"[.!?…؟।。！？][\x22\x27)\]»”’」]*"
# Menu entries are delimited by a pipe, or by one of these characters surrounded by spaces.
MENU_SEPARATORS = ">»›•·"

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that identify a short line as a legal or technical site notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 30
    max_symbol_percent: int = 10
    # A line with at least this many words counts as prose if a sentence ends anywhere in it.
    prose_words: int = 10
    # Upper bounds on the average menu entry length (exclusive) and the notice length (inclusive).
    menu_entry_chars: int = 30
    notice_chars: int = 200


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Clean each text line by line and compute its quality metrics, in one projection with no shuffle.

    A line is removed for ``navigation`` (a menu or link label), ``boilerplate`` (a short notice) or
    ``punctuation`` (no complete sentence, too many symbols, or too many runs of ``!`` and ``?``). Blank
    lines are preserved. The cleaned text replaces the original, and these columns are added:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that duplicate an
      earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once), all
      computed on the original text;
    * ``base_failed``: the document has too few words or too many repeated words;
    * ``removed_for``: the rule each removed line failed, and ``removed_chars``: their total length;
    * ``kept``: the base checks passed and at most ``max_loss_percent`` of the characters were removed.

    Returns one row per input row, including duplicates. Null text stays null and is treated as empty, so it
    fails. Texts are not truncated. Empty input yields an empty result. Other columns pass through unless
    their name collides with an output column.
    """
    aliased = AliasedInput(docs, text=text)
    input_df = aliased.rows.selectExpr("*", "coalesce(text, '') AS whole")
    metrics_df = with_pushdown_barrier(
        input_df,
        f"{_word_metrics('whole')} AS by_word",
        f"{_line_metrics('whole', rules)} AS by_line",
    )
    base_failed = (
        f"by_word.n_words < {rules.min_words}"
        f" OR 100 * by_word.n_repeat_words > {rules.max_repeat_percent} * by_word.n_words"
    )
    within_loss_limit = f"100 * by_line.removed_chars <= {rules.max_loss_percent} * bigint(length(whole))"
    return aliased.restore(
        metrics_df,
        **{text: "IF(text IS NULL, NULL, by_line.cleaned)"},
        n_words="by_word.n_words",
        word_chars="by_word.word_chars",
        n_symbols=f"bigint(regexp_count(whole, '[{SYMBOLS}]'))",
        n_dup_lines="by_line.n_dup_lines",
        n_repeat_words="by_word.n_repeat_words",
        base_failed=base_failed,
        kept=f"NOT ({base_failed}) AND {within_loss_limit}",
        removed_for="by_line.removed_for",
        removed_chars="by_line.removed_chars",
    )


def first_failed_line_rule(line: str, rules: QualityRules) -> str:
    """Build a SQL expression for the name of the first rule a line fails, or null if it passes."""
    is_short = f"length({line}) <= {rules.notice_chars}"
    is_nav_label = rf"{line} RLIKE r'(?i)^[\s\p{{P}}]*+(?:{'|'.join(NAVIGATION_LABELS)})[\s\p{{P}}]*+$'"
    has_boilerplate = f"{line} RLIKE r'(?i){'|'.join(BOILERPLATE_PHRASES)}'"
    return f"""CASE
        WHEN NOT {has_word(line)} THEN NULL
        WHEN {_is_menu(line, rules)} OR {is_short} AND {is_nav_label} THEN 'navigation'
        WHEN {is_short} AND {has_boilerplate} THEN 'boilerplate'
        WHEN NOT {_has_sentence(line, rules)} OR {_is_noisy(line, rules)} THEN 'punctuation'
    END"""


def _is_menu(line: str, rules: QualityRules) -> str:
    """Build a predicate for menu lines. A cheap substring check skips the regex for most lines."""
    has_separator = " OR ".join(
        f"contains({line}, '{separator}')" for separator in f"|{MENU_SEPARATORS}"
    )
    separator_count = (
        rf"IF({has_separator}, regexp_count({line}, r'\|| [{MENU_SEPARATORS}] '), 0)"
    )
    return let(
        "n",
        separator_count,
        f"n >= 2 AND length({line}) < {rules.menu_entry_chars}L * (n + 1)",
    )


def _has_sentence(line: str, rules: QualityRules) -> str:
    """Build a predicate for lines that contain a complete sentence.

    The leading ``.*`` starts the search at the end of the line, where it usually matches immediately.
    """
    has_terminal_punctuation = f"{line} RLIKE r'(?s)^.*(?:{SENTENCE_END}|:){SPACE}*+$'"
    is_prose = f"{line} RLIKE r'{SENTENCE_END}{SPACE}' AND {word_count(line)} >= {rules.prose_words}"
    return f"({has_terminal_punctuation} OR {is_prose})"


def _is_noisy(line: str, rules: QualityRules) -> str:
    """Build a predicate for lines with too many symbols or too many runs of ``!`` and ``?``.

    A single pass reduces the line to ``marks``, the characters that both checks count.
    """
    has_excess_symbols = f"100L * regexp_count(marks, '[{SYMBOLS}]') > {rules.max_symbol_percent}L * length({line})"
    has_excess_punctuation = let(
        "n",
        "regexp_count(marks, '[!?]{2,}')",
        f"n >= 3 AND 5L * n > {word_count(line)}",
    )
    return let(
        "marks",
        f"regexp_replace({line}, '[^{SYMBOLS}!?]+', ' ')",
        f"{has_excess_symbols} OR {has_excess_punctuation}",
    )


def _line_metrics(text: str, rules: QualityRules) -> str:
    duplicate_count = let(
        "worded",
        f"filter(lines, l -> {has_word('l')})",
        "size(worded) - size(array_distinct(worded))",
    )
    metrics = f"""named_struct(
        'n_dup_lines', bigint({duplicate_count}),
        'cleaned', {join_lines('filter(lines, (l, i) -> faults[i] IS NULL)')},
        'removed_for', filter(faults, fault -> fault IS NOT NULL),
        'removed_chars', bigint(length(array_join(filter(lines, (l, i) -> faults[i] IS NOT NULL), '')))
    )"""
    failed_rules = f"transform(lines, line -> {first_failed_line_rule('line', rules)})"
    return let("lines", split_lines(text), let("faults", failed_rules, metrics))


def _word_metrics(text: str) -> str:
    metrics = f"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(array_join(words, ''))),
        'n_repeat_words', IF(size(words) < 4, 0L, bigint({_words_in_repeated_windows('words')}))
    )"""
    return let("words", split_into_words(text), metrics)


def _words_in_repeated_windows(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting by 64-bit hash makes duplicate trigrams adjacent. Most texts have no duplicates and skip the sort.
    """
    hashes = f"transform(slice({words}, 3, size({words})), (third, i) -> xxhash64({words}[i], {words}[i + 1], third))"
    sorted_windows = let(
        "starts",
        "sequence(0, size(hashes) - 1)",
        "sort_array(arrays_zip(hashes, starts))",
    )
    is_duplicate = (
        "(start, k) -> sorted[k] = get(sorted, k - 1) OR sorted[k] = get(sorted, k + 1)"
    )
    duplicate_starts = let(
        "windows",
        sorted_windows,
        let("sorted", "windows.hashes", f"filter(windows.starts, {is_duplicate})"),
    )
    covered_positions = f"flatten(transform({duplicate_starts}, start -> array(start, start + 1, start + 2)))"
    return let(
        "hashes",
        hashes,
        f"IF(size(array_distinct(hashes)) = size(hashes), 0, size(array_distinct({covered_positions})))",
    )
