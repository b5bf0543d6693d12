"""Document quality by a factorisation machine.

Features of a text are its hashed words, statistics of its structure, and its
recorded length.  Every feature has a weight and a short vector; two features
that occur together add the product of their vectors.  The sum over all pairs is
half of (square of the sum minus sum of the squares), so scoring takes time in
proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.llm.sampling import bounded_sample, fold_of
from outlay.sources import read_table

#: Slots that words are hashed to.
SLOTS = 1 << 14
#: Length of a feature's vector.
FACTORS = 8
#: Documents scored at a time, which bounds the memory of a task.
SLICE = 200
#: A document is predicted to be good from this score on.
GOOD = 0.3

BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-", b"!",
    b"|", b"#$%&*@^~", b"<>{}[]/\\=+_`", bytes(range(128, 256)),
]
STATISTICS = len(BYTE_CLASSES) + 7


class Slots(dict):
    """Slot of each word, hashed when first met."""

    def __missing__(self, word: str) -> int:
        slot = crc32(word.encode()) % SLOTS
        if len(self) < 500_000:
            self[word] = slot
        return slot


def structure(data: bytes, words: Counter, n_chars: int | None) -> np.ndarray:
    """Statistics of a text: its lengths, kinds of characters and repetition."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[np.frombuffer(c, np.uint8)].sum() / max(1, len(data)) for c in BYTE_CLASSES]
    total = sum(words.values())
    return np.array([
        *np.sqrt(shares), np.log1p(len(data)), np.log1p(total), len(data) / (total + 1) / 10,
        len(words) / max(1, total), max(words.values(), default=0) / max(1, total),
        np.log1p(max(0, n_chars or 0)), float(n_chars is None),
    ])


def features(text: str, n_chars: int | None, slots: Slots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and weights of a text's words, and its statistics."""
    words = Counter(text.lower().split())
    found = np.fromiter(map(slots.__getitem__, words), np.int32, len(words))
    weights = np.log1p(np.fromiter(words.values(), np.float64, len(words)))
    return found, weights / max(1e-9, np.sqrt((weights**2).sum())), structure(text.encode(), words, n_chars)


@dataclass
class FactorMachine:
    """Weights and vectors of all features, and the scale of the statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def join(self, rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers and values of all rows in a line, and where each row starts."""
        more = np.arange(SLOTS, SLOTS + STATISTICS)
        scaled = lambda s: np.clip((s - self.mean) / self.scale, -4, 4) / np.sqrt(STATISTICS)
        at = np.concatenate([np.r_[r[0], more] for r in rows])
        values = np.concatenate([np.r_[r[1], scaled(r[2])] for r in rows])
        return at, values, np.cumsum([0, *(len(r[0]) + STATISTICS for r in rows)])[:-1]

    def margin(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of each row, with the sums and terms that the gradient needs."""
        terms = self.vectors[at] * values[:, None]
        sums = np.add.reduceat(terms, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(terms**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[at] * values, starts) + pairs, sums, terms

    def score(self, rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability that each row is good."""
        return 1 / (1 + np.exp(-np.clip(self.margin(*self.join(rows))[0], -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12) -> FactorMachine:
    """Minimise the log loss by Adam on small batches."""
    rng = np.random.default_rng(11)
    stats = np.array([r[2] for r in rows])
    size = SLOTS + STATISTICS
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorMachine(
        float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)), stats.mean(0), stats.std(0) + 1e-6
    )
    state = [np.zeros((size, FACTORS + 1)), np.zeros((size, FACTORS + 1))]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            at, values, starts = model.join([rows[i] for i in batch])
            margin, sums, terms = model.margin(at, values, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            lengths = np.diff(np.r_[starts, len(at)])
            each = np.repeat(error, lengths) * values
            slopes = np.c_[each, each[:, None] * (np.repeat(sums, lengths, axis=0) - terms)]
            slope = np.stack([np.bincount(at, s, size) for s in slopes.T], axis=1)
            slope += 1e-5 * np.c_[model.weights, model.vectors]
            step += 1
            state[0] += 0.1 * (slope - state[0])
            state[1] += 0.001 * (slope**2 - state[1])
            move = 0.02 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
            model.weights -= move[:, 0]
            model.vectors -= move[:, 1:]
            model.bias -= 0.1 * error.sum()
    return model


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> FactorMachine | None:
    """Learn from documents with a 0 or 1 in ``quality`` of ``labels`` (by ``doc_id``).

    The documented bound: about ``sample_rows`` labelled documents, chosen by the
    hash of their id, are read as whole texts.  None if no document is labelled.
    """
    chosen = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", sample_rows)
    kind = T.StructType([
        T.StructField("slots", T.ArrayType(T.IntegerType())), T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("statistics", T.ArrayType(T.DoubleType())),
    ])

    @F.arrow_udf(kind)
    def of(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        slots = Slots()
        rows = [features(t.as_py() or "", n.as_py(), slots) for t, n in zip(texts, lengths)]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], pa.list_(k)) for i, k in enumerate([pa.int32(), pa.float64(), pa.float64()])],
            ["slots", "weights", "statistics"],
        )

    # The sample is bounded, so its ids may be sent to all tasks.
    labelled = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
    found = labelled.select(of("text", "n_chars").alias("f"), "quality").toArrow()
    if not found.num_rows:
        return None
    rows = [
        tuple(np.asarray(r[k], d) for k, d in (("slots", np.int64), ("weights", float), ("statistics", float)))
        for r in found["f"].to_pylist()
    ]
    return fit(rows, found["quality"].to_numpy().astype(float))


def score(text: Column, n_chars: Column, model: FactorMachine | None) -> Column:
    """Probability that a text is good, 0.5 without a model.  A null text counts as empty."""
    if model is None:
        return F.lit(0.5)
    slots = Slots()

    @F.arrow_udf(T.DoubleType())
    def of(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for start in range(0, len(texts), SLICE):
            part = zip(texts.slice(start, SLICE), lengths.slice(start, SLICE))
            found.append(model.score([features(t.as_py() or "", n.as_py(), slots) for t, n in part]))
        return pa.array(np.concatenate(found))

    return of(text, n_chars)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five parts of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = learn(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), score(F.col("text"), F.col("n_chars"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
