"""Word tokenisation and input column aliasing shared by the operators."""

from pyspark.sql import DataFrame

# Words are separated by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> str:
    """Count the words in the text. Return 0 for null."""
    return f"bigint(coalesce(regexp_count({text}, r'{WORD}'), 0))"


def split_into_words(text: str) -> str:
    """Split text into words. Replacing whitespace and splitting on a space is faster than matching ``WORD``."""
    for code_point in range(0x09, 0x0E):
        text = f"replace({text}, chr({code_point}), ' ')"
    return f"array_remove(split({text}, ' '), '')"


def has_word(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"{text} RLIKE r'{WORD}'"


def split_lines(text: str) -> str:
    """Split text into lines. The result round-trips through ``join_lines``."""
    return rf"split({text}, '\n')"


def join_lines(lines: str) -> str:
    """Join an array of lines with newlines."""
    return rf"array_join({lines}, '\n')"


class AliasedInput:
    """An input DataFrame whose columns are aliased to avoid collisions with an operator's own.

    ``rows`` contains every input column under an internal alias, plus the columns the operator reads
    under the names it requested.
    """

    def __init__(self, df: DataFrame, /, **columns_by_alias: str):
        self._names = df.columns
        self._hidden = [f"_carried_{position}" for position in range(len(self._names))]
        alias_exprs = (
            f"{self.hidden(name)} AS {alias}"
            for alias, name in columns_by_alias.items()
        )
        self.rows = df.toDF(*self._hidden).selectExpr("*", *alias_exprs)

    def hidden(self, name: str) -> str:
        """Return the internal alias of an input column."""
        for input_name, alias in zip(self._names, self._hidden):
            if input_name.lower() == name.lower():
                return alias
        raise ValueError(f"The input has no column {name!r}, only {self._names}.")

    def restore(self, rows: DataFrame, /, **outputs: str) -> DataFrame:
        """Restore the input columns and append the outputs. An output replaces a same-named column in place."""
        output_names = {name.lower(): name for name in outputs}
        names = [output_names.get(name.lower(), name) for name in self._names]
        exprs = [outputs.get(name, alias) for name, alias in zip(names, self._hidden)]
        new_columns = [name for name in outputs if name not in names]
        return rows.selectExpr(*exprs, *map(outputs.get, new_columns)).toDF(
            *names, *new_columns
        )
