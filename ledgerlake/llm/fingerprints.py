"""Near duplicates by SimHash fingerprints and pivot distance tables.

Every bit of a document's fingerprint is the majority of that bit over the
hashes of its three-word shingles, so similar texts differ in few bits.
Fingerprints that differ in at most three bits are linked, and documents that
links connect are one component.

1. Fingerprints are cut into five parts.  With three differing bits at most,
   two parts are equal, so linked fingerprints meet in one of ten tables that
   are keyed by two parts each.
2. Where several fingerprints share a key, their distances to reference
   fingerprints (pivots) are tabulated.  Two fingerprints are at least as far
   apart as their distances to any pivot differ: pairs with a difference above
   three are discarded.  The survivors are compared bit by bit.
3. Keys with very many fingerprints are cut into blocks, and every two blocks
   meet, so no pair is left out.  Each task returns only as many links as it
   takes to connect its fingerprints, never all pairs.

Equal fingerprints are one until the end, so groups of copies cost nothing.
Letters A to Z are lower-cased.  A text of fewer than three words is one
shingle; texts without words (null and empty ones too) have the fingerprint 0,
which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.common import numbered, saved
from ledgerlake.llm.components import linked_groups

SHINGLE, SEED = 3, 42
DIFFERENT = 3
#: Widths of the parts, lowest bits first.
PARTS = (13, 13, 13, 13, 12)
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, "u8")
#: About how many fingerprints of a key one block holds.
BLOCK = 1000


def fingerprint(text: str) -> int:
    """The 64-bit fingerprint of a text."""
    words = text.encode().lower().split()  # splits at space, tab, line feed, vertical tab, form feed and return
    if not words:
        return 0
    flat = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(SHINGLE, len(words))
    hashes = np.fromiter((xxh64_intdigest(flat[a : b - 1], SEED) for a, b in zip([0, *ends], ends[width - 1 :])), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame) -> DataFrame:
    """``doc_id, print`` of each numbered text; the fingerprint is kept as a signed number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))], names=["doc_id", "print"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def _blocks(prints: DataFrame) -> DataFrame:
    """``block, print``: fingerprints that share a key, in blocks of bounded size."""
    ends = list(accumulate(PARTS))
    parts = [((1 << width) - 1) << (end - width) for width, end in zip(PARTS, ends)]
    masks = [np.uint64(a | b).astype("i8").item() for a, b in combinations(parts, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    # saved, so that the join is free to split a large key over several tasks
    shared = saved(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    cut = F.ceil(F.col("n") / BLOCK)
    placed = keyed.join(shared, "key").select("print", "key", cut.alias("cut"), F.pmod(F.xxhash64("print", "key"), cut).alias("own"))
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("cut") - 1))).where("own != met or cut = 1")
    return met.select(F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias("block"), "print")


def linked_places(block: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all linked pairs that share a block; ``block`` is in order."""
    pivots = [np.bitwise_count(prints ^ p).astype("i1") for p in PIVOTS]
    found = []
    for shift in range(1, len(block)):
        near = np.flatnonzero(block[shift:] == block[:-shift])
        if not len(near):
            break
        for distances in pivots:
            near = near[np.abs(distances[near] - distances[near + shift]) <= DIFFERENT]
        near = near[np.bitwise_count(prints[near] ^ prints[near + shift]) <= DIFFERENT]
        found.append((near, near + shift))
    none = np.empty(0, "i8")
    return np.concatenate([none, *[a for a, _ in found]]), np.concatenate([none, *[b for _, b in found]])


def connected_places(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the first place that the pairs ``(a, b)`` connect it to."""
    first = np.arange(n)
    while True:
        least, joined = np.minimum(first[a], first[b]), first.copy()
        for side in (a, b):
            np.minimum.at(joined, side, least)
            np.minimum.at(joined, first[side], least)
        joined = joined[joined]
        if (joined == first).all():
            return first
        first = joined


def print_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all linked ones among distinct fingerprints."""

    def links(block: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        first = connected_places(len(found), *linked_places(block, found.view("u8")))
        more = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(found[first[more]]), pa.array(found[more])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = np.empty(0, "i8"), np.empty(0, "i8")
        for batch in batches:
            block = np.concatenate([block, batch.column("block").to_numpy()])
            found = np.concatenate([found, batch.column("print").to_numpy()])
            whole = int(np.searchsorted(block, block[-1])) if len(block) else 0  # the last block may go on
            yield links(block[:whole], found[:whole])
            block, found = block[whole:], found[whole:]
        yield links(block, found)

    return _blocks(prints).repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row.

    The component's id is its smallest document id, null if none has one.
    """
    printed = saved(fingerprints(numbered(docs, id_col, text_col)))
    distinct = saved(printed.groupBy("print").agg(F.min("doc_id").alias("smallest")))
    groups = linked_groups(print_links(distinct.select("print"))).select(F.col("node").alias("print"), "label")
    named = saved(distinct.join(groups, "print", "left").withColumn("label", F.coalesce("label", "print")))
    smallest = named.groupBy("label").agg(F.min("smallest").alias("component_id"))
    # saved, so that the join is free to split a large group of copies over several tasks
    component = saved(named.join(smallest, "label").select("print", "component_id"))
    return printed.join(component, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
