"""Naming relations for later SQL without copying them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and return the view.

    The view is only a name for the plan: nothing is computed or copied, and
    SQL over it is optimised together with the plan behind it.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
