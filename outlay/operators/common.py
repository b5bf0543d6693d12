"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row, without a join.

    Each frame is padded with typed nulls for the other frames' columns, the
    rows are unioned, and one global aggregation keeps each column's only
    non-null value.
    """
    types = {f.name: f.dataType for frame in frames for f in frame.schema.fields}
    names = list(types)
    padded = [
        frame.select(*[F.col(n) if n in frame.columns else F.lit(None).cast(types[n]).alias(n) for n in names])
        for frame in frames
    ]
    rows = reduce(DataFrame.unionByName, padded)
    return rows.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
