"""Fill-in-the-middle documents, cut at exact characters.

Texts are stored as UTF-8, where the place of a character in bytes is not known
from its number.  A learned index tells it: straight segments predict the offset
of every character to within a small error, and the error itself is stored in one
byte per character.  So a cut is one prediction and one correction, whatever the
characters before it, and many cuts of many texts are made at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.sampling import draws
from outlay.sources import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes by which a segment may be wrong; a residual fits in one signed byte.
ERROR = 127
#: Bytes of text indexed at a time, which bounds the memory of a task.
SLICE = 2 << 20


class OffsetIndex:
    """Byte offsets of ascending positions by straight segments and residuals."""

    def __init__(self, offsets: np.ndarray):
        """Fit segments to ``offsets``: one for all, halved wherever it is wrong by more than ERROR."""
        size = len(offsets)
        self.residuals = np.zeros(size, np.int8)
        open_, done = np.array([[0, size]] if size else np.empty((0, 2)), np.int64), []
        while len(open_):
            starts, ends = open_.T
            slopes = (offsets[ends - 1] - offsets[starts]) / np.maximum(ends - 1 - starts, 1)
            lengths = ends - starts
            into = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            at = np.repeat(starts, lengths) + into
            wrong = offsets[at] - np.repeat(offsets[starts], lengths) - np.rint(np.repeat(slopes, lengths) * into).astype(np.int64)
            good = np.maximum.reduceat(np.abs(wrong), np.cumsum(lengths) - lengths) <= ERROR
            fits = np.repeat(good, lengths)
            self.residuals[at[fits]] = wrong[fits]
            done.append(np.c_[starts, offsets[starts], slopes][good])
            halves = np.c_[starts, starts + lengths // 2, ends][~good]
            open_ = np.r_[halves[:, :2], halves[:, 1:]]
        segments = np.concatenate([np.empty((0, 3)), *done])
        segments = segments[np.argsort(segments[:, 0])]
        self.starts, self.offsets, self.slopes = segments[:, 0].astype(np.int64), segments[:, 1].astype(np.int64), segments[:, 2]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        """Exact byte offsets of ``positions``."""
        segment = np.searchsorted(self.starts, positions, "right") - 1
        into = positions - self.starts[segment]
        return self.offsets[segment] + np.rint(self.slopes[segment] * into).astype(np.int64) + self.residuals[positions]


def rearranged(texts: pa.Array, forms: list[str], first: np.ndarray, second: np.ndarray) -> list[bytes]:
    """Texts (binary) cut after ``first`` and ``second`` characters and put in the order of their form."""
    data = np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)
    ends = np.cumsum([len(t.as_buffer()) for t in texts])
    # Characters begin at every byte that continues no other; the end is a boundary too.
    offsets = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
    index = OffsetIndex(offsets)
    starts = np.r_[0, ends[:-1]]
    characters = np.searchsorted(offsets, starts)
    cuts = zip(starts.tolist(), index[characters + first].tolist(), index[characters + second].tolist(), ends.tolist())
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    found = []
    for form, (start, a, b, end) in zip(forms, cuts):
        prefix, middle, suffix = (data[i:j].tobytes() for i, j in ((start, a), (a, b), (b, end)))
        order = {
            "plain": (prefix, middle, suffix), "psm": (p, prefix, s, suffix, m, middle), "spm": (s, suffix, p, prefix, m, middle),
        }
        found.append(b"".join(order[form]))
    return found


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Turn ``percent`` of the documents into fill-in-the-middle examples.

    A text is cut at two random characters into prefix, middle and suffix, marked
    and reordered so that the middle comes last: prefix first (``psm``), or suffix
    first (``spm``) in ``suffix_first`` percent of them.  Cuts and forms depend on
    ``seed`` and ``doc_id`` alone.  Empty texts and texts that contain a mark stay
    ``plain``; null counts as empty, and rows without a ``doc_id`` share one draw.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``, one row per row of ``docs``;
    other columns are ignored.
    """
    one, two, three, four = draws(F.col("doc_id"), seed, 4)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (three % 100 >= percent), "plain").when(four % 100 < suffix_first, "spm").otherwise("psm")
    n = F.char_length(text).cast("bigint")
    planned = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), n.alias("n"), form.alias("form"), one.alias("a"), two.alias("b"))
    planned = planned.select(
        "doc_id", "n", "form", F.least(F.col("a") % (F.col("n") + 1), F.col("b") % (F.col("n") + 1)).alias("first"),
        F.greatest(F.col("a") % (F.col("n") + 1), F.col("b") % (F.col("n") + 1)).alias("second"), F.col("text").cast("binary").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) for t in batch.column("text")])
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE)))
                part = batch.slice(start, stop - start)
                first, second = (part.column(c).to_numpy() for c in ("first", "second"))
                output = rearranged(part.column("text"), part.column("form").to_pylist(), first, second)
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(output, pa.binary())], [*part.schema.names[:5], "output"])
                start = stop

    cut = planned.mapInArrow(run, "doc_id bigint, n bigint, form string, first bigint, second bigint, output binary")
    only_cut = lambda c: F.when(F.col("form") != "plain", c)
    return cut.select(
        "doc_id", "n", "form", only_cut(F.col("first")).alias("prefix_chars"),
        only_cut(F.col("second") - F.col("first")).alias("middle_chars"), F.col("output").cast("string").alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``."""
    # Marks occur nowhere else in a text that was cut, so they part it in four.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
    )


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of the output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
