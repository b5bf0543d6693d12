"""Secrets in texts: known patterns, and values that would be hard to guess.

Three patterns find assigned credentials, cloud access keys and long hexadecimal
keys.  Beyond them, the value that follows a credential word is judged by how
many guesses it takes: the cheapest way to cut it into words, dates, repeats,
keyboard walks and arbitrary characters.  Only values that cost many guesses are
reported, so ``login: welcome`` is left alone.  Which words are frequent is counted
over the documents themselves, whatever their language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlay.sources import read_table
from outlay.sources.workspace import written

KINDS = ["assign", "access", "hex", "guess"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential word and the value given to it, quoted or up to the next space.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|login|auth|bearer|(?:api|private|access)[_-]?key)"""
    r"""["']?\x20?(?:[:=]|\x20is\x20)\x20?(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"']{6,}))""",
    re.I | re.A,
)
#: One of these is in every text that CONTEXT or ASSIGN matches.
HINTS = ("pass", "pwd", "secret", "token", "credential", "login", "auth", "bearer", "key")
#: Values that take at least this many guesses (as a power of ten) are reported.
HARD = 10.0
#: What it costs to know which kind of piece comes next.
PIECE = log10(5)
#: Frequent words of passwords, the most frequent first.
WORDS = (
    "password pass admin love welcome monkey dragon master login hello secret test user root guest changeme default "
    "letmein sunshine princess shadow football baseball superman batman access flower summer winter spring autumn "
    "hunter killer ginger pepper cookie computer internet server database system service account office company "
    "london paris berlin monday friday january june july august october november december green blue red black white "
    "silver orange purple tiger lion horse battery staple correct house happy lucky money power magic star freedom "
    "the and you key token demo example sample temp new old my one two three"
).split()
RANKS = {w: i + 1 for i, w in enumerate(WORDS)}
#: Longer words are not looked up.
LONGEST_WORD = 24
LETTERS = re.compile(r"[^\W\d_]{3,%d}" % LONGEST_WORD)
LEET = str.maketrans("013457@$", "oieastas")
WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz"]
NEXT = {pair for row in WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
DATE = re.compile(
    r"(?:19|20)\d\d(?:[01]\d[0-3]\d)?|[0-3]\d[01]\d(?:19|20)\d\d"
    r"|[0-3]?\d([-./])[0-3]?\d\1(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d([-./])[01]?\d\2[0-3]?\d", re.A
)


def word_cost(piece: str, ranks: dict[str, int]) -> float | None:
    """Guesses (power of ten) for a ranked word in any case and with digits for letters."""
    lowered = piece.lower()
    rank = ranks.get(lowered) or ranks.get(lowered.translate(LEET))
    if rank is None:
        return None
    return log10(rank) + log10(2) * ((piece != lowered) + (lowered not in ranks))


def date_cost(piece: str) -> float | None:
    """Guesses (power of ten) for a year, or for a day written with or without separators."""
    if not DATE.fullmatch(piece):
        return None
    return log10(200 if len(piece) == 4 and piece.isdigit() else 73_000 if piece.isdigit() else 730_000)


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Power of ten of the guesses needed for ``value``, over its cheapest segmentation.

    ``ranks`` has the known words, 1 for the most frequent.  Long values are read
    only until no segmentation can stay below ``HARD``.
    """
    best = [0.0]
    repeat = walk = 0
    for end, char in enumerate(value, 1):
        size = 10 if char.isdigit() else 26 if char.isalpha() else 33
        # A stretch of arbitrary characters pays for each of them.
        cost = best[-1] + log10(size)
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if best[start] + PIECE >= cost:
                continue
            piece = value[start:end]
            known = word_cost(piece, ranks)
            if known is None and char.isdigit() and 4 <= end - start <= 10:
                known = date_cost(piece)
            if known is not None:
                cost = min(cost, best[start] + PIECE + known)
        if end > 1 and char != value[end - 2]:
            repeat = end - 1
        if end > 1 and (value[end - 2].lower(), char.lower()) not in NEXT:
            walk = end - 1
        for start in (repeat, walk):
            if end - start >= 3:
                cost = min(cost, best[start] + PIECE + log10(94 * (end - start)))
        best.append(cost)
        # Whatever follows continues from one of these places and adds to its cost.
        if cost >= HARD and min(best[repeat], best[walk], *best[-LONGEST_WORD:]) >= HARD:
            break
    return best[-1]


def word_ranks(docs: DataFrame, vocabulary: int = 50_000) -> dict[str, int]:
    """Ranks of the words known to ``guess_cost``: those of passwords, then the most frequent of ``text``.

    A word counts once per document and must be in more than one.  Values given
    to credential words do not count, so a secret never makes itself known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                lowered = text.as_py().lower()
                if any(hint in lowered for hint in HINTS):
                    lowered = ASSIGN.sub(" ", CONTEXT.sub(" ", lowered))
                found.update(set(LETTERS.findall(lowered)))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n bigint")
    words = written(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    # A histogram of few steps tells from which count on there are no more than
    # ``vocabulary`` words, so only these are sorted and reach the driver.
    step = F.floor(F.log2("n") * 64)
    steps = sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True)
    lowest = next((s for (s, _), total in zip(steps, accumulate(n for _, n in steps)) if total > vocabulary), 0)
    top = words.where(step > lowest).orderBy(F.desc("n"), "word").collect()
    return {w: i + 1 for i, w in enumerate(dict.fromkeys([*WORDS, *(row["word"] for row in top)]))}


def spans_of(text: str, ranks: dict[str, int] = RANKS) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, ordered; kinds are indexes of KINDS."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        covered = sorted((start, end) for start, _, end in found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            known = any(a <= start and end <= b for a, b in covered)
            if not known and guess_cost(text[start:end], ranks) >= HARD:
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(text: Column, ranks: dict[str, int] = RANKS) -> Column:
    """Secrets of a text as an array of ``kind``, ``start`` and ``end``, in order.

    Positions count characters, ``end`` exclusive.  Kinds are ``assign``,
    ``access``, ``hex`` and ``guess``; the last gives the value only, and is left
    out where another kind covers it.  ``ranks`` are the words that make a value easy
    to guess, best taken from ``word_ranks``.  A null or empty text has no secrets.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(T.ArrayType(T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )))
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_of(t.as_py() or "", ranks)] for t in texts], kind
        )

    return of(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them are."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text"), word_ranks(docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
