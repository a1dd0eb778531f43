"""Streaming deduplication that emits only the first occurrence of a row, however late duplicates arrive.

``dropDuplicates`` alone would shuffle every copy of a row to a single task. Both functions here
reduce duplicates map-side before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from titlemill.operators.grouping import summarise


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate narrow, frequently repeated rows with a stateful aggregation on batch timestamps."""
    timestamped_df = df.selectExpr("*", "current_timestamp() AS batch_time")
    flagged_df = summarise(
        timestamped_df, by=df.columns, is_new="min(batch_time) = max(batch_time)"
    )
    return flagged_df.filter("is_new").drop("is_new")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows by a short key, storing only the key in state.

    Each scan task drops keys already seen in its current or previous Arrow batch, so a hot key is
    shuffled roughly once per task.
    """

    def drop_recent_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = None
        for batch in batches:
            keys = pc.unique(batch[key])
            new_keys = (
                keys
                if previous_keys is None
                else keys.filter(pc.invert(pc.is_in(keys, previous_keys)))
            )
            yield batch.take(pc.index_in(new_keys, batch[key]))
            previous_keys = keys

    return df.mapInArrow(drop_recent_duplicates, df.schema).dropDuplicates([key])
