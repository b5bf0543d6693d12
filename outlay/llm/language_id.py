"""Language identification by words first, character n-grams for the rest.

A word seen in training scores each language by its log frequency there.  An
unseen word is scored by its longest character n-grams that were seen, falling
back from five characters to one.  The word scores of a text add up to the
posterior of each language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.llm.sampling import bounded_sample, fold_of
from outlay.sources import read_table
from outlay.sources.workspace import written

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Words remembered at a time by a task, which bounds its memory.
REMEMBERED = 300_000


def words_of(text: str) -> list[str]:
    """Runs of letters, lower-cased."""
    return WORD.findall(text.lower())


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word, with its ends marked from two characters on."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of known words and of their n-grams."""

    languages: list[str]
    words: dict[str, np.ndarray]
    ngrams: dict[str, np.ndarray]

    def score(self, word: str) -> np.ndarray:
        """Log frequency of one word in each language."""
        known = self.words.get(word)
        if known is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            seen = [self.ngrams[g] for g in grams(word, size) if g in self.ngrams]
            if seen:
                return np.mean(seen, axis=0)
        return np.zeros(len(self.languages))


class Rows(dict):
    """Row number of each word's scores; unseen words are scored when first met."""

    def __init__(self, model: LanguageModel):
        self.model, self.scores = model, []

    def __missing__(self, word: str) -> int:
        self.scores.append(self.model.score(word))
        self[word] = len(self.scores) - 1
        return self[word]


def log_frequencies(counts: dict[str, np.ndarray], languages: int) -> dict[str, np.ndarray]:
    """Smoothed log share of each entry in its language."""
    total = sum(counts.values(), np.zeros(languages))
    return {k: np.log((n + 0.1) / (total + 0.1 * len(counts))) for k, n in counts.items()}


def learn(labelled: DataFrame, sample_rows: int = 10_000, vocabulary: int = 12_500) -> LanguageModel:
    """Count words per language in ``text`` and ``lang`` of labelled rows.

    Two documented bounds keep the model small: whole texts of about
    ``sample_rows`` rows, chosen by the hash of ``doc_id``, and the
    ``vocabulary`` most frequent words of each language, so a frequent language
    never crowds out a rare one.  Rows without text or language teach
    nothing.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.update((lang, w) for w in words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                 pa.array(list(found.values()), pa.int64())], ["lang", "word", "n"],
            )

    counted = bounded_sample(rows, "doc_id", sample_rows).select("lang", "text").mapInArrow(
        count, "lang string, word string, n bigint"
    )
    counts = written(counted.groupBy("word", "lang").agg(F.sum("n").alias("n")), "word-counts")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= vocabulary).select("word").distinct()
    top = counts.join(frequent, "word").groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("by")).orderBy("word").collect()
    languages = sorted({lang for row in top for lang, _ in row["by"]})
    words, ngrams = {}, {}
    for row in top:
        counts = np.zeros(len(languages))
        for lang, n in row["by"]:
            counts[languages.index(lang)] = n
        words[row["word"]] = counts
        for size in range(1, LONGEST_GRAM + 1):
            for g in grams(row["word"], size):
                ngrams[g] = ngrams.get(g, 0) + counts
    return LanguageModel(languages, log_frequencies(words, len(languages)), log_frequencies(ngrams, len(languages)))


def predict(text: Column, model: LanguageModel) -> Column:
    """Predicted language and its posterior, as a struct of ``lang`` and ``score``.

    ``und`` with score 0 if the text is null or has no letter, or if the model
    has seen no language.  Equal posteriors go to the first language by name.
    """
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    known = Rows(model)

    @F.arrow_udf(kind)
    def of(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            words = words_of(text.as_py() or "")
            if not model.languages or not any(c.isalpha() for w in words for c in w):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            if len(known) > REMEMBERED:
                known.clear()
                known.scores.clear()
            rows = Counter(map(known.__getitem__, words))
            total = np.array(list(rows.values()), float) @ np.array([known.scores[i] for i in rows])
            best = int(total.argmax())
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents to learn from: two of three parts by id, the third is held out."""
    return docs.where(fold_of(F.col("doc_id"), 3) != 1)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = learn(training_rows(docs))
    found = docs.select(
        "doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), predict(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
