"""Lines are cleaned before documents are judged. The junk is made up for the tests."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_python_stage,
    with_conflicting_columns,
    words,
)
from tests.support import rows
from titlemill.llm.quality import QualityRules, apply_quality_rules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(8)
    fragments = ["a", "b", "A", "#", "<😀", " ", " ", " ", "\n", "\t", "\u00a0"]
    repetitive_rows = [
        (100 + n, "".join(rng.choices(fragments, k=n)), None) for n in range(300)
    ]
    phrase = " ".join(f"w{n}" for n in range(15))
    boundary_rows = [
        (500, f"{phrase} {generate_text(9, 30)} {phrase}", None),
        (501, f"{phrase} {generate_text(9, 29)} {phrase}", None),
    ]
    records = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        *boundary_rows,
        (502, "a a a a", None),
        (503, "spam " * 100_000, None),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, records), "words", "whole", "n_words", "kept"
        )
    )
    assert not has_python_stage(result)
    expected = [
        (doc_id, "clash", *reference_base_metrics(text)) for doc_id, text, _ in records
    ]
    assert rows(result.select("doc_id", "words", *METRIC_COLUMNS)) == rows(expected)
    assert rows(result.filter("base_failed").select("kept").distinct()) == rows(
        [(False,)]
    )
    assert rows(
        result.filter("doc_id BETWEEN 1 AND 3").select("doc_id", "text", "source")
    ) == rows(EDGE_CASE_ROWS[:3])
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    rule_by_line = {
        "Home | News | About us | Contact.": "navigation",
        "Start » Shoes » Red shoes.": "navigation",
        "Read more...": "navigation",
        "This site uses cookies.": "boilerplate",
        "© Example. ALL RIGHTS RESERVED.": "boilerplate",
        "A heading without an end": "punctuation",
        "buy### now$$$ and*** save%%% more&&& today.": "punctuation",
        "BUY!! NOW!! AND!! SAVE!!": "punctuation",
        " ".join(["tag"] * 40): "punctuation",
    }
    valid_lines = [
        'She said: "It is done."',
        "You will need:",
        "これは文です。",
        "Is 1 < 2? Really?!\r",
        "",
        f"{generate_text(1, 20)} trailing words",
        f"{generate_text(2, 23)} It explains the privacy policy. {generate_text(3, 23)}",
    ]
    records = [(n, line, None) for n, line in enumerate([*rule_by_line, *valid_lines])]
    result = sorted(apply_quality_rules(documents(spark, records)).collect())
    assert [(row.text, row.removed_for) for row in result] == [
        *(("", [rule]) for rule in rule_by_line.values()),
        *((line, []) for line in valid_lines),
    ]


def test_line_rules_match_reference_for_random_punctuation(spark):
    def get_removal_reasons(line: str) -> list[str]:
        n_separators = len(re.findall(r"\|| [>»] ", line))
        n_punctuation_runs = len(re.findall("[!?]{2,}", line))
        if n_separators >= 2 and len(line) < 30 * (n_separators + 1):
            return ["navigation"]
        has_terminator = line.rstrip().endswith(":") or line.rstrip().rstrip(
            ")"
        ).endswith(tuple(".!?。"))
        has_sentence = (
            has_terminator
            or re.search(r"[.!?。]\)*\s", line)
            and len(words(line)) >= 10
        )
        is_noisy = (
            10 * sum(map(line.count, "#|>")) > len(line)
            or n_punctuation_runs >= 3
            and 5 * n_punctuation_runs > len(words(line))
        )
        return ["punctuation"] if words(line) and (is_noisy or not has_sentence) else []

    rng, fragments = random.Random(3), [
        *["word ", " "] * 4,
        *".!?。:)#|>\r😀",
        "!!",
        " » ",
        " > ",
    ]
    records = [
        (n, "".join(rng.choices(fragments, k=n % 50)), None) for n in range(3000)
    ]
    result = apply_quality_rules(documents(spark, records))
    assert rows(result.select("doc_id", "removed_for")) == rows(
        [(n, get_removal_reasons(line)) for n, line, _ in records]
    )


def test_rejects_document_exceeding_max_loss_percent(spark):
    clean_text = generate_text(4, 60)
    records = [
        (extra, f"{clean_text}\n{'x' * (len(clean_text) + extra)}", None)
        for extra in (1, 2)
    ]
    result = apply_quality_rules(
        documents(spark, records), QualityRules(max_loss_percent=50)
    )
    assert rows(result.select("doc_id", "text", "base_failed", "kept")) == rows(
        [(1, clean_text, False, True), (2, clean_text, False, False)]
    )
