"""Heavy-hitter detection using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Per-task sketches are merged in this many groups before the final merge, so no single task merges them all.
_MERGE_GROUPS = 64


def find_heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values making up at least ``min_fraction`` of the non-null rows, with an ``estimate`` and the ``total``.

    Only sketches are shuffled, never raw values. A frequent-items sketch that tracks n values has an error
    below 3.5 / n of the total, here under a fifth of ``min_fraction``. Every value that reaches
    ``min_fraction`` is therefore reported, and none below half of it.
    """
    max_items_tracked = math.ceil(20 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    partial_sketches = (
        df.filter(col(column).isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), lit(max_items_tracked)
            ).alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by an always-true condition so that empty input yields no rows instead of an empty merge.
    merged_sketch = partial_sketches.groupBy(col("total") > 0).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = merged_sketch.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), lit(top_k))),
        "total",
    )
    return top_items.filter(col("count") >= 0.75 * min_fraction * col("total")).toDF(
        column, "estimate", "total"
    )
