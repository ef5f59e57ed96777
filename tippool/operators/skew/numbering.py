"""Consecutive row numbering across all partitions of a table."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tippool.storage.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort rows and number them from 1, avoiding the single partition of a global window.

    A range sort distributes the rows evenly and each partition is numbered locally, then offset by
    the sizes of the preceding partitions. The sorted rows are checkpointed because recomputing them
    would sample different range boundaries. Ties are broken by source partition ID, so a large set
    of duplicates can span several ranges.
    """
    sorted_df = checkpoint(
        df.withColumn("part", spark_partition_id())
        .orderBy(*order_by, "part")
        .withColumns(
            {"part": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    sizes = dict(sorted_df.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(json.dumps([*offsets])), "array<bigint>")[col("part")]
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(_ROW_MASK)
    ).drop("part")
