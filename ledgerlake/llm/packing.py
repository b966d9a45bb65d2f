"""Packing tokenised documents into fixed-length training sequences.

Every document is encoded and ends in one closing token.  Only a document
longer than a sequence is cut, into full pieces and one shorter piece at its
start.  Pieces are dealt at random over groups of bounded size, and each group
is packed by the sum-of-squares rule: a piece goes where the squared counts of
open sequences per remaining gap become smallest, be it an open sequence or a
new one.  This keeps gaps of all sizes open, so later pieces find an exact fit.

Null texts are empty: such a document is its closing token alone.  Repeated
rows are packed once each.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, saved
from ledgerlake.llm.word_bpe import byte_symbols

SEQUENCE_TOKENS = 1024
CLOSING_TOKEN = 2
#: Pieces in one packing group; a group leaves a few sequences partly filled.
GROUP_PIECES = 100_000
#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(spec: str):
    """An encoder for a byte-level BPE vocabulary in the JSON of the ``tokenizers`` library.

    Such vocabularies number their tokens in merge order, so ids serve as ranks.
    """
    import tiktoken

    loaded = json.loads(spec)
    to_byte = {s: b for b, s in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in s): i for s, i in loaded["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``row, doc_id, piece, start, length, ids_crc32`` for each piece of each document."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(spec.value)
        closing = np.array([CLOSING_TOKEN], "<u4")
        for batch in batches:
            out: list[list[int]] = [[], [], [], [], [], []]
            for row, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                ids = np.concatenate([encoder.encode_to_numpy(text, allowed_special="all").astype("<u4"), closing])
                first = len(ids) % limit or limit
                starts = [0, *range(first, len(ids), limit)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    for column, value in zip(out, (row, doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(out)], names=["row", "doc_id", "piece", "start", "length", "ids_crc32"])

    return numbered(docs).mapInArrow(run, "row long, doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: Iterable[int], limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset for each length, in the given order."""
    lengths = np.asarray(lengths, dtype="i8")
    where, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    n_open = np.zeros(limit + 1, "i8")  # open sequences by remaining gap
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    opened = 0
    for i, size in enumerate(lengths):
        # filling gap g leaves g - size: the sum of squares changes by 2 * (n[g - size] - n[g] + 1)
        change = n_open[: limit - size + 1] - n_open[size:] + 1
        change[0] -= n_open[0]  # full sequences aren't open
        change = 2 * change
        change[0] -= 1
        change[n_open[size:] == 0] = np.iinfo("i8").max
        new = 2 * n_open[limit - size] + 1 if size < limit else 0
        best = int(change.argmin())
        if change[best] <= new:
            gap = best + size
            sequence = open_by_gap[gap].pop()
            n_open[gap] -= 1
        else:
            gap, sequence = limit, opened
            opened += 1
        where[i], offset[i] = sequence, limit - gap
        if left := gap - size:
            n_open[left] += 1
            open_by_gap[left].append(sequence)
    return where, offset


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``row, piece, length``.

    Full pieces are a sequence of their own.
    """
    # a row's full pieces are numbered apart from the packed sequences, which are even
    alone = pieces.where(F.col("length") == limit).withColumns(
        {"sequence_id": 2 * F.monotonically_increasing_id() + 1, "offset": F.lit(0).cast("bigint")}
    )
    rest = pieces.where(F.col("length") < limit)
    groups = max(1, -(-rest.count() // group_pieces))

    def run(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        # the rule packs some lengths better in falling order and others as they come: keep the fuller result
        part = part.sort_values(["row", "piece"])
        falling = part.sort_values("length", ascending=False, kind="stable")
        tried = [(p, *sum_of_squares(p["length"], limit)) for p in (part, falling)]
        part, where, offset = min(tried, key=lambda t: t[1].max())
        return part.assign(sequence_id=2 * (where * groups + key[0]), offset=offset).drop(columns="_group")

    dealt = rest.withColumn("_group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    packed = dealt.groupBy("_group").applyInPandas(run, pieces.schema.add("sequence_id", "long").add("offset", "long"))
    return alone.unionByName(packed)


def packed_documents(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents packed: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece."""
    return pack(saved(token_pieces(docs, vocabulary, limit)), limit).drop("row")
