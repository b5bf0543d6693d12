"""Readers for the raw contract table and the other inputs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.schema import RAW_SCHEMA


NULL_SENTINEL = "\u0000"
# Columns of the raw table that hold text even if every value looks like a number.
TEXT_COLUMNS = ("contractId", "infraYear", "location")


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema, nested structs included."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             text: Sequence[str] = TEXT_COLUMNS, **options) -> DataFrame:
    """Read a CSV export with a header, inferring types from every row.

    ``samplingRatio=1.0`` makes inference look at all rows, so a text value in
    the last row keeps a column as string.  Quoted fields may span lines, a
    quoted empty field stays ``''`` and an unquoted empty field is null.
    Surrounding spaces are kept.  Columns named in ``text`` stay strings whatever
    their values, so a key such as ``007`` keeps its zeros.  Pass ``schema`` to
    skip inference.

    At scale: inference is an extra full pass over the input, and a file
    whose quoted fields may span lines cannot be split between tasks, so a
    large export should arrive as many files, or with a schema.
    """
    opts = {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "quote": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # The parser hands an unquoted empty field over as this sentinel, which
        # becomes null, while a quoted "" stays an empty string.
        "nullValue": NULL_SENTINEL,
        "emptyValue": "",
        "encoding": "UTF-8",
        "mode": "FAILFAST",
        "dateFormat": "yyyy-MM-dd",
        "preferDate": "true",
    }
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is None:
        inferred = reader.option("inferSchema", "true").option("samplingRatio", "1.0").csv(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text else f.dataType) for f in inferred])
    return spark.read.options(**opts).schema(schema).csv(path)


def is_csv_path(path: str) -> bool:
    """True when the path names a CSV file, in any letter case."""
    return path.rstrip("/").lower().endswith(".csv")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Spark so any file system works."""
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException:
        return False
    return True


def resolve_source(raw_folder: str, path: str | None = None, spark: SparkSession | None = None,
                   csv_name: str = "raw_dataset.csv", parquet_name: str = "raw_projects.parquet") -> str:
    """Pick the raw input: an explicit path, else the folder's CSV, else its Parquet.

    With a session the CSV is looked up through Spark's file systems (HDFS,
    object stores); without one, on the driver's local view of the folder.
    """
    if path:
        return path
    csv_path = f"{raw_folder.rstrip('/')}/{csv_name}"
    found = path_exists(spark, csv_path) if spark is not None else os.path.exists(csv_path)
    if found:
        return csv_path
    return f"{raw_folder.rstrip('/')}/{parquet_name}"


def scan_source(spark: SparkSession, raw_folder: str, path: str | None = None) -> DataFrame:
    """Read the resolved raw input with the reader its extension selects."""
    chosen = resolve_source(raw_folder, path, spark)
    if is_csv_path(chosen):
        return scan_csv(spark, chosen)
    return scan_parquet(spark, chosen)


def location_from_json(df: DataFrame, column: str = "location") -> DataFrame:
    """Turn a JSON text ``location`` column back into its region/province struct.

    CSV exports carry the struct as JSON text; an empty field gives a null
    struct.  A struct column is left as it is.
    """
    if not isinstance(df.schema[column].dataType, T.StringType):
        return df
    struct_type = RAW_SCHEMA["location"].dataType
    parsed = F.from_json(F.col(column), struct_type)
    return df.withColumn(column, F.when(F.col(column).isNull() | (F.col(column) == ""), F.lit(None)).otherwise(parsed))


def conform_raw(df: DataFrame) -> DataFrame:
    """Cast a raw table read from any source to the raw contract layout.

    CSV inference may type an all-null column as string or a key as a number;
    this restores the documented types column by column, in stored order.
    """
    df = location_from_json(df)
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
