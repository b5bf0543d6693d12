"""From raw documents to token ids, stage by stage.

Each stage takes the documents its predecessor kept and returns what it keeps,
with the same columns; the last returns token ids.  ``run`` writes every stage's
result to the shared folder and reads it back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm import bpe, exact_dedup, language_id, mixing, simhash
from outlay.sources import read_table
from outlay.sources.workspace import written


#: Languages to keep, None for all that the documents name, and how sure one must be.
LANGUAGES: tuple[str, ...] | None = None
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: tuple[str, ...] | None = LANGUAGES,
                   least: float = LEAST_SCORE) -> DataFrame:
    """Documents in one of the wanted languages; texts whose language is uncertain go.

    Where no document names its language there is nothing to tell it by, and every
    text with a letter stays.
    """
    model = language_id.learn(language_id.training_rows(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_id.predict(F.col("text"), model).alias("found"))
    wanted = F.col("found.lang").isin(*(model.languages if languages is None else languages))
    return found.where(wanted & (F.col("found.score") >= least)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_new(docs, exact_dedup.fresh_index())


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents thinned out until junk and toxic text have their target weights at most; none is repeated."""
    return mixing.mix(docs, mixing.document_domains(spark, folder), mixing.TARGETS, most=1.0)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_and_decode(docs, bpe.default_vocabulary()).select("doc_id", "ids")


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
