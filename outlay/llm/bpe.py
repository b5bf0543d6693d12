"""Byte-pair encoding by guess and check, and decoding.

Merging a word pair by pair is slow, and mostly the result is what a greedy
longest match finds.  So each distinct word is first cut greedily into its
longest tokens.  A cut is right exactly when every two neighbouring tokens,
encoded on their own, come out as these two tokens; the neighbours of all new
words are checked together, each distinct pair once.  Only words that fail are
merged exactly.

Works with vocabularies whose words end in a suffix token (``</w>``) and whose
pieces are bytes shown as characters.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.sources import read_table

#: Characters encoded at a time, which bounds the memory of a task.
SLICE = 2_000_000
#: Distinct chunks of text remembered at a time by a task.
REMEMBERED = 400_000
#: Symbols of a word up to which pairs are searched one by one.
SHORT = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordEncoder:
    """Token ids of words, and the token strings of ids, for one vocabulary."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        #: Rank of each pair that can be merged, and the token that each rank makes.
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [self.ids[a + b] for a, b in model["merges"]]
        self.symbols = {i: [i] for i in self.ids.values()}
        for (a, b), rank in self.ranks.items():
            self.symbols[self.made[rank]] = self.symbols[a] + self.symbols[b]
        #: Tokens that end a word, without their suffix, and tokens that don't.
        self.last = {t.removesuffix(self.end): i for t, i in self.ids.items() if t.endswith(self.end)}
        self.inner = {t: i for t, i in self.ids.items() if not t.endswith(self.end)}
        #: Length of the longest token that begins with two given characters.
        self.reach: dict[str, int] = {}
        for token in self.inner:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 1), len(token))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.bytes = dict(enumerate(byte_characters()))
        self.forget()

    def forget(self) -> None:
        """Start with no remembered chunks, words and pairs."""
        self.rows: dict[str, int] = {}
        self.known: dict[str, list[int]] = {}
        self.fits: dict[int, bool] = {}
        self.flat, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges exactly: the earliest learned first, then from the left."""
        if len(symbols) > SHORT:
            return self.merge_long(symbols)
        ids, none = list(symbols), len(self.made)
        ranks = [self.ranks.get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks:
            rank = min(ranks)
            if rank == none:
                break
            i = ranks.index(rank)
            ids[i : i + 2] = [self.made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = self.ranks.get((ids[i], ids[i + 1]), none)
        return ids

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same by a queue of pairs, so that the time hardly grows faster than the word."""
        ids: list[int | None] = list(symbols)
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(self.ranks[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j < 0 or self.ranks.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self.made[rank], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (ids[left], ids[right]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[ids[left], ids[right]], left))
        return [i for i in ids if i is not None]

    def propose(self, word: str) -> list[int]:
        """Cut a word greedily into its longest tokens."""
        found, at, end = [], 0, len(word)
        while (token := self.last.get(word[at:])) is None:
            stop = min(end - 1, at + self.reach.get(word[at : at + 2], 1))
            while (token := self.inner.get(word[at:stop])) is None:
                stop -= 1
            found.append(token)
            at = stop
        found.append(token)
        return found

    def compatible(self, codes: np.ndarray) -> np.ndarray:
        """Whether each coded pair of neighbours comes out as that pair when encoded."""
        distinct, where = np.unique(codes, return_inverse=True)
        for code in distinct.tolist():
            if code not in self.fits:
                a, b = divmod(code, len(self.names) + 1)
                pair = [a, b - 1] if b else [a]
                self.fits[code] = self.merge([s for t in pair for s in self.symbols[t]]) == pair
        return np.array([self.fits[c] for c in distinct.tolist()], bool)[where]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words given in byte characters."""
        if not words:
            return []
        found = [self.propose(w) for w in words]
        sizes = np.array([len(f) for f in found])
        flat = np.array([t for f in found for t in f], np.int64)
        ends = np.cumsum(sizes)
        # Each token with the next one of its word; the last one has none, and is
        # checked on its own only if it is the whole word.
        following = np.r_[flat[1:], 0] + 1
        following[ends - 1] = 0
        checked = np.ones(len(flat), bool)
        checked[ends - 1] = sizes == 1
        right = np.ones(len(flat), bool)
        right[checked] = self.compatible(flat[checked] * (len(self.names) + 1) + following[checked])
        for i in np.flatnonzero(~np.logical_and.reduceat(right, ends - sizes)):
            word = words[i]
            found[i] = self.merge([self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]])
        return found

    def pieces(self, chunk: str) -> list[str | int]:
        """Words (in byte characters) and special token ids of a text without white space."""
        found: list[str | int] = []
        at = 0
        if chunk.isascii() and chunk.isprintable() and not self.specials.search(chunk):
            # Such characters stand for themselves and are always composed.
            return self.words.findall(chunk.lower())
        for special in [*self.specials.finditer(chunk), None]:
            plain = unicodedata.normalize("NFC", chunk[at : special.start() if special else None])
            # Lower-cased character by character, so a final sigma is not special.
            plain = plain.replace("Σ", "σ").lower()
            found += [w.encode().decode("latin-1").translate(self.bytes) for w in self.words.findall(plain)]
            if special:
                found.append(self.special[special[0]])
                at = special.end()
        return found

    def learn(self, chunks: list[str]) -> None:
        """Encode and remember pieces of text that were not met before."""
        split = [self.pieces(c) for c in chunks]
        known = self.known
        words = list(dict.fromkeys(p for s in split for p in s if isinstance(p, str) and p not in known))
        known.update(zip(words, self.encode_words(words)))
        ids = [[t for p in s for t in (known[p] if isinstance(p, str) else [p])] for s in split]
        self.flat = np.r_[self.flat, np.array([t for i in ids for t in i], np.int32)]
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.rows) > REMEMBERED:
            self.forget()
        rows, new, sizes, found = self.rows, [], [], []
        for text in texts:
            # str.split also cuts at the separators U+001C to U+001F, which are no white space here.
            plain = not any(c in text for c in "\x1c\x1d\x1e\x1f")
            chunks = text.split() if plain else regex.findall(r"\S+", text)
            for chunk in chunks:
                if chunk not in rows:
                    rows[chunk] = len(rows)
                    new.append(chunk)
            found.append(np.fromiter(map(rows.__getitem__, chunks), np.int64, len(chunks)))
        if new:
            self.learn(new)
        at = np.concatenate([np.empty(0, np.int64), *found])
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[at] - (ends - lengths), lengths) + np.arange(total)]
        sizes = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends][sizes].astype(np.int32)), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token strings of each list of ids, joined by one space."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """The encoder of a vocabulary, kept by a Python worker from task to task."""
    return WordEncoder(spec)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    ``vocabulary`` is the path of a tokenizer file; it is read once where the
    job is started and sent along.  Returns ``doc_id``, ``ids`` (the token ids)
    and ``decoded`` (the token strings joined by one space).  A null or empty
    text has no ids and decodes to an empty text.  Rows are independent of each
    other; other columns are ignored.
    """
    spec = Path(vocabulary).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(spec)
        for batch in batches:
            lengths = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = lengths[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(lengths, before + SLICE)))
                part = batch.slice(start, stop - start)
                ids = words.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, words.decode(ids)], ["doc_id", "ids", "decoded"])
                start = stop

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    coded = encode_and_decode(read_table(spark, folder, "documents"), vocabulary or default_vocabulary())
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    """Path of the word vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
