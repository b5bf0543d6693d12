"""Schema-adaptive profiling: schema, row count, missingness and duplicates.

The profiles adapt to any table: text columns are found by type, nested
columns (structs, arrays, maps) are left out of the duplicate check, and
all per-column counts come from a single aggregation over the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.functions import is_blank
from outlay.operators.common import side_by_side

NESTED_TYPES = (T.StructType, T.ArrayType, T.MapType, T.VariantType)

REPORT_COLUMNS = [
    "column_name", "column_type", "position", "nulls", "blanks", "null_pct",
    "row_count", "duplicate_rows", "duplicate_key_rows",
]


def _c(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def scalar_columns(df: DataFrame) -> list[str]:
    """Top-level columns that are not nested types."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, NESTED_TYPES)]


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per top-level column: name, Spark type string and 1-based position."""
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, column_type string, position int")


def profile_row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeated rows and null keys included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _null_pct(nulls: Column, rows: Column) -> Column:
    """Nulls as a percentage of rows, rounded half up to 1 place; null on no rows."""
    return F.round(F.try_divide(nulls.cast("decimal(38,6)") * F.lit(100), rows), 1).cast("double")


def _stat_structs(df: DataFrame) -> list[Column]:
    """One (name, type, position, nulls, blanks) aggregate struct per column."""
    return [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.lit(i + 1).alias("position"),
            F.count_if(_c(f.name).isNull()).alias("nulls"),
            (F.count_if(is_blank(_c(f.name))) if isinstance(f.dataType, T.StringType)
             else F.lit(0).cast("bigint")).alias("blanks"),
        )
        for i, f in enumerate(df.schema.fields)
    ]


def column_stats(df: DataFrame) -> DataFrame:
    """Null and blank counts for every column from one aggregation.

    Blanks are non-null text values that are empty after trimming; other
    types count 0 blanks, and fields inside structs are not inspected.

    Columns: column_name, column_type, position, nulls, blanks, row_count, null_pct.
    """
    one = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*_stat_structs(df)).alias("stats"))
    return one.select(F.inline("stats"), "row_count").withColumn(
        "null_pct", _null_pct(F.col("nulls"), F.col("row_count"))
    )


def profile_missingness(df: DataFrame, only_affected: bool = True) -> DataFrame:
    """Per-column nulls, blanks and null percentage; by default only affected columns."""
    stats = column_stats(df)
    if only_affected:
        stats = stats.where((F.col("nulls") > 0) | (F.col("blanks") > 0))
    return stats.select("column_name", "nulls", "blanks", "null_pct")


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Distinct rows over the scalar columns, a null equal to a null.

    ``distinct()`` aggregates map-side first, so many copies of one row shrink
    before the shuffle.
    """
    return df.select(*[_c(c) for c in scalar_columns(df)]).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def profile_duplicate_rows(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows over scalar columns, and the difference."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = distinct_row_count(df)
    return side_by_side(total, distinct).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows")
    )


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Surplus rows per exact key value summed; null keys form one group; 0 if none."""
    groups = df.groupBy(_c(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicate_key_rows")
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Surplus rows per raw key, or None when the table has no such column."""
    if key not in df.columns:
        return None
    return duplicate_key_rows(df, key)


def audit(df: DataFrame, key: str | None) -> DataFrame:
    """The full audit report: one row per column with the table-wide figures repeated.

    The per-column counts, the duplicate-row count and the duplicate-key
    count are three aggregations; their one-row results are combined and
    then unfolded into one row per column.  ``duplicate_key_rows`` is null
    when ``key`` is None or absent.
    """
    per_column = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*_stat_structs(df)).alias("stats"))
    frames = [per_column, distinct_row_count(df)]
    if key is not None and key in df.columns:
        frames.append(duplicate_key_rows(df, key))
    table = side_by_side(*frames)
    if "duplicate_key_rows" not in table.columns:
        table = table.withColumn("duplicate_key_rows", F.lit(None).cast("bigint"))
    return (
        table.select(F.inline("stats"), "row_count", "distinct_rows", "duplicate_key_rows")
        .withColumn("null_pct", _null_pct(F.col("nulls"), F.col("row_count")))
        .withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))
        .select(*REPORT_COLUMNS)
    )
