"""The strict table kept current from raw contract files arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.cleaning import drop_unusable
from outlay.operators.upsert import DEFAULT_BUCKETS, upsert_batch
from outlay.schema import RAW_SCHEMA


def stream_clean_projects(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int = 1, once: bool = True, buckets: int = DEFAULT_BUCKETS):
    """Clean raw Parquet files as they arrive and upsert them into ``target``.

    Unusable rows are dropped on arrival.  Each micro-batch is merged by key
    into the published table with the strict winner order, gated and
    published as a new version, so the table meets the null and uniqueness
    gates after every batch.  The stream's checkpoint records progress; a
    batch replayed after a restart merges to the same table, so nothing is
    lost or doubled.

    With ``once`` the stream processes what is available and stops; the
    query handle is returned either way.  ``buckets`` sizes a new table's key
    buckets (an existing table keeps its own).
    """
    arriving = drop_unusable(
        spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, batch, target, buckets)

    writer = arriving.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
