"""Exact deduplication against a persistent index of text digests.

The index is a catalog table with one row per text seen so far, bucketed and
sorted by digest.  A new batch is reduced to one row per digest, which lands in
the same buckets, so the sort-merge anti-join that finds unseen texts reads the
index in place and never shuffles it.  Unseen digests are appended.

Every digest is stored with the batch that brought it, so a batch that is run
again after a failure gets the same decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.groups import with_group
from outlay.llm.text import ascii_lower
from outlay.sources import read_table
from outlay.sources.workspace import written


def create_index(spark: SparkSession, table: str, buckets: int | None = None) -> None:
    """Create the index ``table`` unless it exists.

    ``buckets`` is fixed for the life of the table: choose it so that one bucket
    holds about a gigabyte in the end.  By default it is the session's number
    of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
    )


def index_buckets(spark: SparkSession, table: str) -> int:
    """Number of buckets the index was created with."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'")
    return int(described.first()["data_type"])


def text_digest() -> Column:
    """SHA-256 of ``text`` with A-Z in lower case; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))


def deduplicate(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """Decide which rows of a batch stay, and add their texts to ``index``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts in the batch the row with the largest ``doc_id``
    stays, unless an earlier batch already brought the text.

    ``batch`` names the batch.  Run again under the same name, the same rows get the
    same decisions; without a name every run counts as a new batch.

    Returns one row per input row: ``doc_id``, ``digest`` (SHA-256 of the
    lower-cased text), ``keep_id`` (the row that stays, from this batch or an
    earlier one), ``group_size`` (equal texts in this batch) and ``kept``.
    Other columns are ignored.  Rows that repeat a ``doc_id`` together with its
    text share one decision.  Rows without a ``doc_id`` lose against rows with
    one.  An empty batch gives no rows and leaves the index as it was.
    """
    spark, batch = docs.sparkSession, batch or uuid.uuid4().hex
    create_index(spark, index)
    buckets = index_buckets(spark, index)
    digests = written(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")),
        "digests",
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("group_size"))
        .repartition(buckets, "digest")
    )
    stored = spark.table(index)
    seen = stored.where(F.col("batch") != batch).hint("merge")
    unseen = groups.join(seen, "digest", "left_anti").withColumn("keep_id", F.col("last_id"))
    known = groups.join(seen.groupBy("digest").agg(F.max("keep_id").alias("keep_id")), "digest")
    decided = written(
        unseen.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False))), "decided"
    )
    new = decided.where("new").select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(buckets, "digest")
    if not stored.where(F.col("batch") == batch).isEmpty():
        new = new.join(stored.where(F.col("batch") == batch).hint("merge"), "digest", "left_anti")
    new.write.insertInto(index)
    return with_group(digests, decided, "digest", "group_size").select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept")
    )


def keep_new(docs: DataFrame, index: str, batch: str | None = None) -> DataFrame:
    """One row of ``docs`` for each text that ``deduplicate`` keeps, with all its columns.

    Of rows that repeat a ``doc_id`` together with its text, any one stays.
    """
    kept = deduplicate(docs, index, batch).where("kept").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("rows"))
    # The columns travel in a struct, where their names meet no others.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), text_digest().alias("sum"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("sum") == F.col("digest")))
    # Only repeated rows have to meet each other.
    return rows.where("rows = 1").unionByName(rows.where("rows > 1").dropDuplicates(["sum"])).select("row.*")


def fresh_index() -> str:
    """Name for an index that no earlier run has used."""
    return f"text_digests_{uuid.uuid4().hex}"


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays.

    Runs the batch operator over ``documents`` with a new index.
    """
    found = deduplicate(read_table(spark, folder, "documents"), fresh_index())
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


# What the job returns, stated over the whole table at once.
DEDUPLICATE_DOCUMENTS_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
