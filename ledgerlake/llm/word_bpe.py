"""Byte-pair encoding of texts with a word-level vocabulary, and decoding.

The vocabulary file is the JSON of the ``tokenizers`` library with a BPE model
whose words end in a suffix.  A text is split at special tokens, normalised
(NFC, lower case) and cut into words; each word's bytes become a doubly linked
list of symbols.  A priority queue holds the ranks of all adjacent pairs; the
lowest rank, leftmost first, merges, and entries whose symbols have changed
meanwhile are skipped.  Decoding joins the vocabulary strings of the ids with
single spaces, as the library does for a vocabulary without a decoder.

Null and empty texts have no tokens.  Encoding runs on Spark's tasks, which
remember frequent words; the words kept are bounded, the result is not.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
#: Characters that ``str.split`` takes for blanks and Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 64
ROWS_AT_ONCE = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in itself else next(rest)) for b in range(256)]


class WordBpe(dict):
    """Maps a stretch of text without blanks to the bytes of its int32 token ids."""

    def __init__(self, spec: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        loaded = json.loads(spec)
        model = loaded["model"]
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: The id of symbols that the vocabulary lacks; they are left out of the result.
        self.unknown = max(vocabulary.values()) + 1
        self.span = self.unknown + 1
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.ranks = {vocabulary[a] * self.span + vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        symbols, suffix = byte_symbols(), model.get("end_of_word_suffix") or ""
        self.inner = [vocabulary.get(s, self.unknown) for s in symbols]
        self.last = [vocabulary.get(s + suffix, self.unknown) for s in symbols]
        self.special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in loaded["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.remembered = remembered

    def __missing__(self, stretch: str) -> bytes:
        pieces = PIECES.findall(stretch)
        ids = self.merge(stretch) if pieces == [stretch] else b"".join([self[p] for p in pieces])
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= self.remembered:
                self.clear()  # frequent words are soon back
            self[stretch] = ids
        return ids

    def merge(self, word: str) -> bytes:
        """The ids of the symbols that are left of a word once no pair can merge."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        n, span, rank_of = len(ids), self.span, self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # for each symbol, the rank of its pair with the next one; -1 if they don't merge
        ranks = [rank_of(a * span + b, -1) for a, b in zip(ids, ids[1:])] + [-1]
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if ranks[i] != rank:
                continue  # one of the two has merged with another symbol since
            gone = after[i]
            ids[i], ids[gone], ranks[gone] = self.merged[rank], -1, -1
            right = after[i] = after[gone]
            ranks[i] = -1
            if right < n:
                before[right] = i
                if (rank := rank_of(ids[i] * span + ids[right], -1)) >= 0:
                    ranks[i] = rank
                    heappush(queue, rank << 32 | i)
            left = before[i]
            if left >= 0:
                ranks[left] = rank = rank_of(ids[left] * span + ids[i], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | left)
        return array("i", [i for i in ids if i >= 0 and i != self.unknown]).tobytes()

    def encode(self, text: str) -> bytes:
        if self.split_special and "<" in text:
            parts = self.split_special.split(text)
        else:
            parts = [text]
        return b"".join(self.special[p] if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # each letter on its own: a final sigma gets no form of its own
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        stretches = regex.split(r"\p{White_Space}+", text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, stretches))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordBpe:
    """One encoder for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    return WordBpe(spec)


@lru_cache(maxsize=2)
def _strings(spec: str) -> pa.Array:
    """The vocabulary string of each id."""
    loaded = json.loads(spec)
    by_id = {i: s for s, i in loaded["model"]["vocab"].items()} | {t["id"]: t["content"] for t in loaded["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)])


def _lists(chunks: list[bytes]) -> pa.ListArray:
    sizes = np.array([len(c) // 4 for c in chunks], "i8")
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("i4")), pa.array(np.frombuffer(b"".join(chunks), "<i4")))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """Replace the text column by ``out``, the token ids.  ``vocabulary`` is the path of the JSON file, read once."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c not in (text_col, out)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(spec.value)
        for b in _slices(batches):
            ids = _lists([bpe.encode(t or "") for t in b.column(text_col).to_pylist()])
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in others], ids], names=[*others, out])

    schema = docs.select(*others).schema.add(out, ArrayType(IntegerType()))
    return docs.select(*others, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the vocabulary strings of the ids, joined by single spaces."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())
    columns = [c for c in encoded.columns if c != out]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _strings(spec.value)
        for b in _slices(batches):
            ids = b.column(ids_col)
            words = pa.ListArray.from_arrays(pa.array(np.asarray(ids.offsets) - ids.offsets[0].as_py(), pa.int32()), strings.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in columns], pc.binary_join(words, " ")], names=[*columns, out])

    return encoded.select(*columns).mapInArrow(run, encoded.select(*columns).schema.add(out, "string"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    both = decode(encode(texts, vocabulary), vocabulary)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
