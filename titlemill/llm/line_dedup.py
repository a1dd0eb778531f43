"""Remove boilerplate lines that appear across many sites, such as banners and share prompts.

A line repeated on every page of one site may be real content, but a line found on many unrelated sites
is boilerplate. Lines are therefore filtered by distinct site count rather than occurrence count.
"""

from pyspark.sql import DataFrame

from titlemill.functions.arrays import let
from titlemill.llm.columns import AliasedInput, split_lines, join_lines
from titlemill.operators.grouping import summarise
from titlemill.operators.tuning import with_pushdown_barrier
from titlemill.storage.workspace import (
    delete_materialised,
    materialise,
    only_result_kept,
)

LINE_KEY = ["line_hash", "line_bytes"]
_TEXT_KEY = ["text_hash", "copy_hash"]
_TRIMMED_LINE_SQL = r"btrim(padded, ' \t\u000B\u000C\r')"

# Use an estimate only if it differs from the threshold by more than this many standard errors and more than one site.
SKETCH_ERROR_MARGIN = 6
# Maximum number of boilerplate line hashes to inline in every task. Larger sets use a join, with the same result.
MAX_LISTED_LINES = 50_000


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from every text.

    Lines are compared after trimming ASCII whitespace. Blank lines and line order are preserved. Replaces
    the text column and adds ``n_lines_removed``. Only hashes are aggregated. Texts are shuffled once if more
    than ``MAX_LISTED_LINES`` distinct lines are removed, and otherwise not at all.

    Returns one row per input row, including duplicates, rows with null ids and rows that lose all their
    lines. A null text stays null. Null sites are excluded from the counts, but their texts are still
    cleaned. Texts are not truncated. Empty input returns an empty result. Other columns are passed through
    unless named ``n_lines_removed``.
    """
    aliased = AliasedInput(docs, doc_id=doc_id, text=text, site=site)
    # The id only salts the join key, distributing duplicate texts across tasks.
    rows = aliased.rows.selectExpr(
        "*", "xxhash64(text) AS text_hash", "hash(doc_id, text) AS copy_hash"
    )
    lines = materialise(_hash_lines(rows), "lines")
    boilerplate = widespread_lines(lines, min_sites, sketch_bits)
    if boilerplate.count() <= MAX_LISTED_LINES:
        flagged = with_pushdown_barrier(
            rows,
            f"{_matching_line_numbers([line.line_hash for line in boilerplate.collect()])} AS going",
        )
    else:
        flagged = rows.drop("doc_id", "text", "site").join(
            _find_lines_to_remove(lines, boilerplate), _TEXT_KEY, "left"
        )
    delete_materialised(lines)
    delete_materialised(boilerplate)

    original_text = aliased.hidden(text)
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), going), line_no -> lines[line_no])"
    return aliased.restore(
        flagged,
        **{
            text: f"IF(array_size(going) > 0, {let('lines', split_lines(original_text), join_lines(retained_lines))}, {original_text})"
        },
        n_lines_removed="bigint(coalesce(array_size(going), 0))",
    )


@only_result_kept
def widespread_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the keys of lines with at least ``min_sites`` distinct ``site`` values.

    Each task builds one partial HyperLogLog sketch per line and the aggregation merges them, so even the
    most frequent line shuffles only one small row per task. Exact distinct counts are computed only for
    lines whose estimate is within the error margin of the threshold.
    """
    margin = max(1.0, SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    lines_with_site = lines.filter("site IS NOT NULL")
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(site), {sketch_bits}))"
    )
    estimates = materialise(
        summarise(lines_with_site, by=LINE_KEY, sites=estimate_expr).filter(
            f"sites >= {min_sites - margin}"
        )
    )

    above_margin = estimates.filter(f"sites > {min_sites + margin}")
    borderline = lines_with_site.join(
        estimates.filter(f"sites <= {min_sites + margin}"), LINE_KEY, "left_semi"
    )
    verified = summarise(borderline, by=LINE_KEY, sites="count(DISTINCT site)").filter(
        f"sites >= {min_sites}"
    )
    return above_margin.unionByName(verified).select(LINE_KEY)


def _hash_lines(docs: DataFrame) -> DataFrame:
    exploded = docs.selectExpr(
        *_TEXT_KEY, "site", f"posexplode({split_lines('text')}) AS (line_no, padded)"
    )
    trimmed = exploded.selectExpr("*", f"{_TRIMMED_LINE_SQL} AS line").filter(
        "line != ''"
    )
    output_exprs = (
        "xxhash64(line) AS line_hash",
        "octet_length(line) AS line_bytes",
        "string(site) AS site",
    )
    return trimmed.selectExpr(*_TEXT_KEY, "line_no", *output_exprs)


def _matching_line_numbers(line_hashes: list[int]) -> str:
    """Build a SQL expression for the line numbers in ``text`` that match ``line_hashes``.

    Spark converts the IN list to a hash set.
    """
    in_list = ", ".join(f"{line_hash}L" for line_hash in line_hashes) or "NULL"
    line_no_expr = f"IF(xxhash64({_TRIMMED_LINE_SQL}) IN ({in_list}), line_no, NULL)"
    return f"array_compact(transform({split_lines('text')}, (padded, line_no) -> {line_no_expr}))"


@only_result_kept
def _find_lines_to_remove(lines: DataFrame, widespread: DataFrame) -> DataFrame:
    """Collect the line numbers to remove from each affected text into the ``going`` column."""
    return summarise(
        lines.join(widespread, LINE_KEY, "left_semi"),
        by=_TEXT_KEY,
        going="collect_set(line_no)",
    )
