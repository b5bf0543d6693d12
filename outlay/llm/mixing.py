"""Mixing a corpus to target weights when documents belong to domains softly.

A table of labels names the domain of some documents.  A classifier learned from
it gives every document a probability for each domain.  Each document then gets
a rate, the expected number of its copies in the mix, such that the expected
tokens of every domain meet the targets: nonnegative least squares over all
documents by projected gradient.  A step needs only one sum per domain from the
whole table, so a handful of numbers reach the driver per step.

Everything is Spark's own expressions: no Python runs on the executors.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.sampling import bounded_sample
from outlay.sources import read_table
from outlay.sources.workspace import written

log = logging.getLogger(__name__)

#: Wanted share of tokens per domain.
TARGETS = {"clean": 0.96, "junk": 0.02, "toxic": 0.02}
#: Slots that words are hashed to.
SLOTS = 16_384
#: The fit ends when targets are missed by less than this share, or when no step brings them closer.
CLOSE = 1e-4
#: Steps without a gain of a hundredth after which the fit gives up.
PATIENCE = 5


def domain_of(quality: Column, toxic: Column) -> Column:
    """Domain of a labelled document; null if neither label is given."""
    return (
        F.when(toxic == 1, "toxic").when(quality == 0, "junk").when(quality.isNotNull() | toxic.isNotNull(), "clean")
    )


def text_slots(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens``, the number of words, and ``slots`` instead of ``text``.

    Slots stand for the distinct words, for the characters that words end in, and
    for the variety of words, which tell decorated or repeated text from prose.
    A null or empty text has no tokens and no slots.
    """
    slot = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(SLOTS)).cast("int")
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    kept = [c for c in docs.columns if c != "text"]
    counted = docs.select(*kept, words.alias("words")).select(
        *kept, F.size("words").alias("tokens"), F.array_distinct("words").alias("words")
    )
    variety = F.floor(10 * F.size("words") / F.col("tokens"))
    found = F.concat(
        F.transform("words", lambda w: slot(w)),
        F.array_distinct(F.transform("words", lambda w: slot(F.lit("end"), F.right(w, F.lit(1))))),
        F.when(F.col("tokens") > 0, F.array(slot(F.lit("variety"), variety))).otherwise(F.array().cast("array<int>")),
    )
    return counted.select(*kept, "tokens", F.array_distinct(found).alias("slots"))


def learn(docs: DataFrame, labels: DataFrame, domains: list[str], sample_rows: int = 5_000) -> dict[str, list[float]]:
    """Log weight of every slot per domain, by naive Bayes; the prior comes last.

    The documented bound: whole texts of about ``sample_rows`` labelled documents
    (``doc_id``, ``domain``), chosen by the hash of their id.
    """
    chosen = bounded_sample(labels.where(F.col("domain").isin(domains)).select("doc_id", "domain"), "doc_id", sample_rows)
    # The sample is bounded, so its ids may be sent to all tasks.
    found = text_slots(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = found.select("domain", F.explode(F.concat(F.array(F.lit(SLOTS)), "slots")).alias("slot"))
    counts = {(r["domain"], r["slot"]): r["count"] for r in rows.groupBy("domain", "slot").count().collect()}
    texts = {d: counts.get((d, SLOTS), 0) for d in domains}
    # Each domain's share of texts with a slot is drawn towards the share among
    # all of them; slots never seen say nothing.
    overall = [sum(counts.get((d, s), 0) for d in domains) / max(1, sum(texts.values())) for s in range(SLOTS)]
    weights = {}
    for d in domains:
        seen = [math.log((counts.get((d, s), 0) + m) / (texts[d] + 1)) if m else 0.0 for s, m in enumerate(overall)]
        weights[d] = [*seen, math.log((texts[d] + 1) / (sum(texts.values()) + len(domains)))]
    # Only differences between domains matter; without the mean, sums stay small.
    means = [sum(column) / len(domains) for column in zip(*weights.values())]
    return {d: [w - m for w, m in zip(weights[d], means)] for d in domains}


def posteriors(docs: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and the probability ``p_<domain>`` of each domain."""
    slots = text_slots(docs.select("doc_id", "text"))

    def log_odds(domain: str) -> Column:
        table = F.split(F.lit(",".join(f"{x:.6g}" for x in weights[domain])), ",").cast("array<double>")
        return F.aggregate("slots", F.lit(weights[domain][-1]), lambda total, slot: total + F.get(table, slot))

    logs = slots.select("doc_id", "tokens", *(log_odds(d).alias(f"l_{d}") for d in weights))
    best = F.greatest(*(F.col(f"l_{d}") for d in weights)) if len(weights) > 1 else F.col(f"l_{next(iter(weights))}")
    odds = {d: F.exp(F.col(f"l_{d}") - best) for d in weights}
    return logs.select("doc_id", "tokens", *((odds[d] / sum(odds.values())).alias(f"p_{d}") for d in weights))


def fit_rates(found: DataFrame, targets: dict[str, float], most: float | None = None) -> Column:
    """Rate of each document of ``posteriors``, as an expression over its columns.

    The domain with the largest target keeps its tokens, and the others are
    thinned out or repeated to match.  No rate exceeds ``most``, so a domain that
    would need more keeps what it has.  Domains without tokens are left out of the
    targets.  A fit that ends short of them says so in the log.
    """
    total = lambda rate: [F.sum(rate * F.col("tokens") * F.col(f"p_{d}")).alias(d) for d in targets]
    there = {d: n for d, n in found.agg(*total(F.lit(1.0))).first().asDict().items() if n}
    rate = F.lit(1.0)
    if not there:
        return rate
    share = sum(targets[d] for d in there)
    largest = max(there, key=targets.__getitem__)
    size = there[largest] * share / targets[largest]
    wanted = {d: size * targets[d] / share for d in there}
    if most is not None:
        wanted = {d: min(size, most * there[d]) for d, size in wanted.items()}
    far = lambda now: max(abs(now[d] - wanted[d]) / max(wanted[d], 1.0) for d in there)
    now, best, waited = there, (far(there), rate), 0
    while best[0] >= CLOSE and waited < PATIENCE:
        # Steps are scaled by each domain's tokens, and rates stay nonnegative.
        rate = F.greatest(F.lit(0.0), rate - sum(F.col(f"p_{d}") * F.lit((now[d] - wanted[d]) / there[d]) for d in there))
        rate = rate if most is None else F.least(F.lit(most), rate)
        now = found.agg(*total(rate)).first().asDict()
        waited = 0 if far(now) < best[0] * 0.99 else waited + 1
        best = min(best, (far(now), rate), key=lambda b: b[0])
    if best[0] >= CLOSE:
        log.warning("the mix misses a target by %.2f%%", 100 * best[0])
    return best[1]


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], most: float | None = None) -> DataFrame:
    """Rates that mix ``docs`` to ``targets``.

    ``labels`` has ``doc_id`` and ``domain``.  Returns one row per document:
    ``doc_id``, ``tokens``, ``p_<domain>`` for each domain, ``rate`` and
    ``copies``, a whole number that is ``rate`` on average and depends on the
    ``doc_id`` alone.  With ``most`` 1 no document is repeated.  Empty and null texts have no tokens and the probabilities
    of the labels' shares.  Without labels all domains are equally likely.
    """
    found = written(posteriors(docs, learn(docs, labels, list(targets))), "posteriors")
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col("doc_id")), F.lit(1_000_000)) / 1e6
    # Rates a hair below a whole number, from rounding, count as that number.
    return found.withColumn("rate", fit_rates(found, targets, most)).withColumn(
        "copies", F.floor(F.round("rate", 3) + chance).cast("int")
    )


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], most: float | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as its ``copies`` say."""
    found = mixing_rates(docs, labels, targets, most).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # The columns travel in a struct, where their names meet no others.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(found, F.col("id").eqNullSafe(F.col("doc_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domains of the documents named in the ``labels`` table."""
    labels = read_table(spark, folder, "labels")
    return labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("domain"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mix of mostly clean text."""
    return mixing_rates(read_table(spark, folder, "documents"), document_domains(spark, folder), TARGETS)
