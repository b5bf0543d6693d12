"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is a majority vote over the hashes of its word
shingles.  To find all fingerprints within a few bits of each other without
comparing all pairs, the bits are cut into so few segments that two such
fingerprints differ by at most one bit in some segment.  Each fingerprint is
indexed under every variant of every segment with one bit deleted; two segments
that differ by at most one bit share such a variant.  Fingerprints that meet
under a variant are verified on all their bits.

Equal fingerprints are one entry of the index however many documents have them.
Where many entries meet under one variant, only enough links to connect them
are returned, never all pairs, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.llm.groups import with_group
from outlay.operators.components import connected_components
from outlay.sources import read_table
from outlay.sources.workspace import written

BITS = 64
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles hashed at a time, which bounds the memory a very long text takes.
BLOCK = 50_000
#: Up to this many entries under one variant are compared pair by pair.
FEW = 32


def fingerprint_of(text: bytes, shingle: int) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text
    of fewer words than ``shingle`` is one shingle; without words it is zero.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, BLOCK):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42)
                for i in range(start, min(count, start + BLOCK))
            ],
            np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash fingerprint (bigint) of a text column; a null text counts as empty."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_buffer().to_pybytes(), shingle) for t in texts.cast(pa.binary())], pa.int64())

    return of(F.coalesce(text, F.lit("")))


def variants(print_: Column, distance: int) -> Column:
    """Hashes of all segments of a fingerprint with one bit deleted."""
    segments = distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = sum(1 << i for i in range(low, high) if i != bit)
            keys.append(F.xxhash64(F.lit(bit), print_.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return F.array(*keys)


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what all close pairs of ``prints`` connect.

    Every entry reached looks only at entries not reached before, so a dense
    group costs little more than its size.
    """
    left, right, rest = [], [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            right.append(rest[near])
            left.append(np.full(len(right[-1]), at))
            queue.extend(right[-1])
            rest = rest[~near]
    return np.concatenate([prints[:0], *left]), np.concatenate([prints[:0], *right])


def links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between entries with equal keys; ``keys`` are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    few = np.repeat(sizes <= FEW, sizes)
    at = np.flatnonzero(few & np.repeat(sizes > 1, sizes))
    for lag in range(1, FEW):
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
        left.append(prints[close])
        right.append(prints[close + lag])
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        a, b = spanning_links(prints[start : start + size], distance)
        left.append(a)
        right.append(b)
    return np.concatenate([prints[:0], *left]), np.concatenate([prints[:0], *right])


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect all of the distinct ``fp`` within ``distance`` bits."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        found = links_within(keys, fps, distance)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], ["src", "dst"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unsigned, because numpy counts the bits of a negative number's absolute value.
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            fps = np.r_[fps, batch.column(1).to_numpy().view(np.uint64)]
            # The last key may go on in the next batch.
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield links(keys[:done], fps[:done])
            keys, fps = keys[done:], fps[done:]
        if len(keys):
            yield links(keys, fps)

    indexed = prints.select(F.explode(variants(F.col("fp"), distance)).alias("key"), "fp")
    return indexed.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few bits.

    Returns ``doc_id``, ``fp`` (the fingerprint), ``component_id``, the smallest
    ``doc_id`` reachable through fingerprints at most ``distance`` bits apart, the
    document itself included, ``component`` (a number for the group) and
    ``text_key`` (a hash of the text).  Texts without words all have the
    fingerprint zero and are linked like any others.  Rows that repeat a
    ``doc_id`` each get a row.  Documents without a ``doc_id`` take the group of
    their fingerprint.  Other columns are ignored.
    """
    prints = written(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"), fingerprint(F.col("text"), shingle).alias("fp")
    ), "fingerprints")
    firsts = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size")), "distinct-fingerprints")
    linked = connected_components(close_links(firsts.select("fp"), distance)).withColumnRenamed("node", "fp")
    named = written(
        firsts.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "named-fingerprints"
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = written(named.join(smallest, "component").select("fp", "size", "component_id", "component"), "fingerprint-groups")
    return with_group(prints, groups, "fp", "size").select("doc_id", "fp", "component_id", "component", "text_key")


def text_key() -> Column:
    """A hash that tells the texts of rows with one ``doc_id`` apart; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest ``doc_id``, with all its columns.

    Rows without a ``doc_id`` come last.  Of rows that repeat the ``doc_id``, the one
    with the smallest hash of its text stays.
    """
    each = near_duplicates(docs, shingle, distance).groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key"), "rows")
    firsts = each.groupBy("component").agg(F.min(order).alias("first"))
    # The columns travel in a struct, where their names meet no others.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), text_key().alias("key")).join(
        firsts.select("first.first_id", "first.first_key", "first.rows", "component"),
        F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")),
    )
    # Only repeated rows have to meet each other.
    return rows.where("rows = 1").unionByName(rows.where("rows > 1").dropDuplicates(["component"])).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by four-word shingles and four bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
