"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from pingloom.functions.numbers import whole_quotient
from pingloom.scratch import materialize


def equal_width_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int
) -> DataFrame:
    """Compute a histogram of an integer column with ``bins`` bins per group, including empty bins.

    Keys must not be null. The bins span the group's value range, extended by 0.5 on each side if all
    values are equal. The last bin includes its upper edge. Each output row has the index ``bin``,
    ``bin_lo``, ``bin_hi`` and ``count``.
    """
    counts = materialize(df.groupBy(*keys, value_col).count())
    extents = counts.groupBy(*keys).agg(
        F.min(value_col).alias("least"),
        (F.max(value_col) - F.min(value_col)).alias("span"),
    )
    min_value, span = col("least"), col("span")
    bin_index = when(span == 0, bins // 2).otherwise(
        whole_quotient((col(value_col) - min_value) * bins, span)
    )
    binned = counts.join(extents, list(keys)).withColumn(
        "bin", least(bin_index, lit(bins - 1)).cast("int")
    )
    all_bins = extents.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    start = when(span == 0, min_value - 0.5).otherwise(min_value)
    total_width = greatest(span, lit(1))
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*keys, "least", "span", "bin")
        .agg(zeroifnull(F.sum("count")).alias("count"))
        .select(
            *keys,
            "bin",
            (start + col("bin") * total_width / bins).alias("bin_lo"),
            (start + (col("bin") + 1) * total_width / bins).alias("bin_hi"),
            "count",
        )
    )
