"""Where jobs put the tables they write when the caller names no location.

Jobs that cut lineage or publish tables need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; the library reads it
from the session.  Only a local-mode session with no such setting gets a fresh
folder of its own, because there the driver's disk is the shared disk.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock, _writers, _before = threading.Lock(), Counter(), {}


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration if needed."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context (Spark Connect) only have the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="outlay-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared folder that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query once the query has ended.

    Otherwise they stay until the driver collects garbage, so a job of many writes would
    need the disk of all of them together.  The session's own setting returns with the
    last of the threads that write at the same time.
    """
    key = id(spark)
    with _lock:
        if not _writers[key]:
            _before[key] = spark.conf.get(FREES_SHUFFLES, "false")
            spark.conf.set(FREES_SHUFFLES, "true")
        _writers[key] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[key] -= 1
            if not _writers[key]:
                del _writers[key]
                spark.conf.set(FREES_SHUFFLES, _before.pop(key))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage at a copy that outlives any executor.  The copy carries no
    partitioning, so a later join shuffles both of its sides and adaptive
    execution can split a hot key.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
