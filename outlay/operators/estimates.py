"""Sketch-based estimates that stay cheap on skewed, very large tables.

HyperLogLog distinct counts and quantile sketches merge partial results from
every task, so a label that covers a large share of the rows costs no more
than any other, and no group is ever collected in one place.

Distinct counts use the DataSketches HLL aggregate: its state is one binary
sketch, so many estimates in one aggregation stay cheap to generate code
for, unlike ``approx_count_distinct`` whose state is one field per register.
Values of any type are hashed to 64 bits first; nulls are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.profiling import _c

# Log2 of the register count of the distinct-count sketches (about 0.8% error).
DISTINCT_LG_K = 14
# Accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k))


def approx_distinct_by(df: DataFrame, group: str, col: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact row count and estimated distinct ``col`` values per ``group``.

    Columns: <group>, projects, <col>s_approx.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("projects"),
        distinct_estimate(F.col(col), lg_k).alias(f"{col}s_approx"),
    )


def approx_percentiles_by(df: DataFrame, group: str, col: str, probs: dict[str, float],
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate percentiles of ``col`` per ``group``.

    ``probs`` maps output names to probabilities; values are taken from the
    group's own rows, as double.
    """
    names = list(probs)
    sketch = F.percentile_approx(F.col(col).cast("double"), [probs[n] for n in names], accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_p")).select(
        group, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_per_column(df: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact nulls and estimated distinct non-null values of every column, in one pass.

    Structs count distinct whole values (for a location, its region and
    province pair).

    Columns: column_name, nulls, distinct_approx.
    """
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(_c(name).isNull()).alias("nulls"),
            distinct_estimate(_c(name), lg_k).alias("distinct_approx"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))
