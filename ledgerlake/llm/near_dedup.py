"""Near-duplicate detection: consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of five-word shingles; the weight is the count in
the text times a damped inverse document frequency.  Two documents are near
duplicates if their weighted Jaccard similarity, the sum of the smaller
weights over the sum of the larger, is at least 0.8.

1. Every shingle's documents are counted.  Parts of the documents send their
   shingles to where each is counted, and get back the counts above one.
2. Improved consistent weighted sampling draws 64 samples from each document.
   Two documents agree in a sample with the probability of their similarity.
   Bands of four samples put likely pairs into common buckets: a pair at 0.8
   misses all 16 bands with a chance of 0.0002.
3. The documents of a bucket are all compared with each other on their whole
   texts.  Larger buckets are first cut into blocks that share one document,
   which connects most near copies; half of the bands go first, and the other
   half passes over buckets whose documents are connected by then.
4. Where a larger bucket still holds several groups, every two of its blocks
   meet, so no pair of a bucket is left out.  Connected documents are a class.

Case and punctuation don't count.  Documents with the same words are one
document until the end, so groups of copies cost nothing.  A text of fewer
than five words is a single shingle; texts without words (null and empty ones
too) are near duplicates of nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlake.llm.common import numbered, saved, without_rows
from ledgerlake.llm.components import linked_groups, relabelled
from ledgerlake.llm.shingles import mix, shingle_hashes, word_hashes

BANDS, BAND_SAMPLES = 16, 4
THRESHOLD = 0.8
#: What a shingle in every document loses of its weight.  More would tear large groups of near copies apart: the text they share is frequent because of them.
DAMPING = 0.25
#: About how many documents of a bucket one block holds.
BLOCK = 400
#: How many row numbers form a part, whose shingles are counted together first.
PART = 2048
#: The bits of a shingle's hash that tell it apart when documents are counted.  Sorted ones of a part then lie less than 32 bits apart.
COUNTED_BITS = 46
#: About how many characters of text one range of shingles stands for.
RANGE = 1 << 22


class WeightedSampler:
    """Draws consistent weighted samples; the random numbers of a shingle come from its hash."""

    def __init__(self, samples: int = BANDS * BAND_SAMPLES, pool: int = 1 << 16):
        random = np.random.default_rng(20)
        self.r, self.c = random.gamma(2, 1, pool).astype("f4"), np.log(random.gamma(2, 1, pool)).astype("f4")
        self.beta = random.random(pool).astype("f4")
        self.shift = np.uint64(64 - int(math.log2(pool)))
        self.factors = random.integers(1, 1 << 63, (samples, 1)).astype("u8") * np.uint64(2) + np.uint64(1)
        self.levels: dict[float, tuple[np.ndarray, np.ndarray]] = {}

    def level(self, log_weight: float) -> tuple[np.ndarray, np.ndarray]:
        """The hash value and the quantised weight for each entry of the pool, at one weight."""
        if log_weight not in self.levels:
            if len(self.levels) > 200:
                self.levels.clear()
            t = np.floor(log_weight / self.r + self.beta)
            self.levels[log_weight] = self.c - self.r * (t - self.beta) - self.r, t.astype("i8").view("u8")
        return self.levels[log_weight]

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value for each sample."""
        best = np.full(len(self.factors), np.inf, "f4")
        found = np.zeros(len(self.factors), "u8")
        each = np.arange(len(found))
        eighths = np.round(np.log(weights) * 8).astype("i8")
        lowest = eighths.min()
        for eighth in np.flatnonzero(np.bincount(eighths - lowest)) + lowest:
            own = shingles[eighths == eighth]
            value, quantised = self.level(float(eighth) / 8)
            for at in range(0, len(own), 4096):
                part = own[at : at + 4096]
                places = ((part * self.factors) >> self.shift).view("i8")
                values = value.take(places)
                first = values.argmin(axis=1)
                least = values[each, first]
                drawn = part[first] ^ mix(quantised[places[each, first]] + np.uint64(1))
                better = least < best
                best, found = np.where(better, least, best), np.where(better, drawn, found)
        return found


def weighted(words: np.ndarray, documents: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text and their weights: count in the text times inverse document frequency.

    ``documents`` tells how many of all ``total`` documents hold each shingle.
    """
    shingles, counts = np.unique(shingle_hashes(words), return_counts=True)
    return shingles, counts * (1 - DAMPING * np.log(documents) / math.log(max(2, total)))


def near_links(groups: list[int], sets: list[tuple[np.ndarray, np.ndarray]], threshold: float = THRESHOLD) -> list[tuple[int, int]]:
    """Links ``(a, b)`` that connect the groups of all near duplicates among some (shingles, weights).

    Every pair is compared by weighted Jaccard similarity, unless its groups are connected already.
    """
    names, group, members = np.unique(np.array(groups, "i8"), return_inverse=True, return_counts=True)
    if len(names) < 2:
        return []
    order = np.argsort(members[group], kind="stable")  # the largest group last: its documents needn't meet each other
    group, sets = group[order], [sets[i] for i in order]
    ends = np.cumsum([len(s) for s, _ in sets])
    starts = ends - [len(s) for s, _ in sets]
    shingles, places = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)
    weights = np.concatenate([w for _, w in sets])
    totals = np.add.reduceat(weights, starts)
    own, joined, links = np.zeros(len(shingles)), group.copy(), []
    for i in range(len(sets) - 1):
        apart = joined[i + 1 :] != joined[i]
        if not apart.any():
            continue
        mine, rest = slice(starts[i], ends[i]), slice(ends[i], None)
        own[places[mine]] = weights[mine]
        shared = np.add.reduceat(np.minimum(own[places[rest]], weights[rest]), starts[i + 1 :] - ends[i])
        own[places[mine]] = 0
        for j in np.flatnonzero(apart & (shared / (totals[i] + totals[i + 1 :] - shared) >= threshold)) + i + 1:
            if joined[j] != joined[i]:
                links.append((int(names[group[i]]), int(names[group[j]])))
                joined[joined == joined[j]] = joined[i]
    return links


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, in four bytes each if all of them fit."""
    steps = np.diff(keys, prepend=keys[:1])
    return keys[:1].tobytes() + steps.astype("u4" if steps.max(initial=0) < 1 << 32 else "u8").tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` keys that were packed."""
    if not size:
        return np.empty(0, "u8")
    steps = np.frombuffer(data, f"u{(len(data) - 8) // size}", offset=8)
    return np.frombuffer(data, "u8", 1) + np.cumsum(steps, dtype="u8")


def counted_keys(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - COUNTED_BITS)


def repeated_shingles(texts: DataFrame, ranges: int) -> DataFrame:
    """``part, keys, documents``: the shingles of each part of the rows that several documents hold, and how many do.

    The hashes are cut into ``ranges``, each of which is counted in one place.
    """
    borders = np.array([(i << COUNTED_BITS) // ranges for i in range(1, ranges)], "u8")

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("row").to_numpy() // PART
            for part in np.unique(parts):
                texts = batch.column("text").filter(pa.array(parts == part))
                sets = [np.unique(counted_keys(shingle_hashes(word_hashes(t.as_py())))) for t in texts]
                keys, documents = np.unique(np.concatenate(sets), return_counts=True)
                cuts = [0, *np.searchsorted(keys, borders), len(keys)]
                rows = [(i, packed(keys[a:b]), documents[a:b].astype("u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int64()), *columns], names=["part", "range", "keys", "documents"])

    def counted(table: pa.Table) -> pa.Table:
        documents = [np.frombuffer(d, "u4") for d in table.column("documents").to_pylist()]
        sets = [unpacked(k, len(d)) for k, d in zip(table.column("keys").to_pylist(), documents)]
        _, places = np.unique(np.concatenate(sets), return_inverse=True)
        sums = np.bincount(places, np.concatenate(documents)).astype("u4")[places]
        found = []
        for keys, n in zip(sets, np.split(sums, np.cumsum([len(k) for k in sets])[:-1])):
            found.append((packed(keys[n > 1]), n[n > 1].tobytes()))
        return pa.table({"part": table.column("part"), "keys": pa.array([k for k, _ in found], pa.binary()), "documents": pa.array([n for _, n in found], pa.binary())})

    schema = "part long, keys binary, documents binary"
    return texts.select("row", "text").mapInArrow(sent, "part long, range long, keys binary, documents binary").groupBy("range").applyInArrow(counted, schema)


def band_keys(texts: DataFrame) -> DataFrame:
    """``row, doc_id, words, documents, total, bands``: a digest of the word sequence, how many of the ``total`` documents hold each shingle, and the key of each band."""
    size = texts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).first()
    total = size.n

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        last, answers, keys, counts = None, [], None, None
        for batch in batches:
            found = []
            for part, row, doc_id, text, known, documents in zip(*[c.to_pylist() for c in batch.columns]):
                if part != last:
                    last, answers, keys = part, [], None
                if row is None:  # the answers of a part come before its documents
                    n = np.frombuffer(documents, "u4")
                    answers.append((unpacked(known, len(n)), n))
                    continue
                if keys is None:
                    keys = np.concatenate([np.empty(0, "u8"), *[k for k, _ in answers]])
                    order = np.argsort(keys)
                    keys, counts = keys[order], np.concatenate([np.empty(0, "u4"), *[n for _, n in answers]])[order]
                words = word_hashes(text)
                if not len(words):
                    found.append((row, doc_id, None, None, None))
                    continue
                own = counted_keys(np.unique(shingle_hashes(words)))
                held = np.ones(len(own), "u4")
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    held = np.where(keys[at] == own, counts[at], held)
                samples = sampler.samples(*weighted(words, held, total)).reshape(BANDS, BAND_SAMPLES)
                key = samples[:, 0]
                for i in range(1, BAND_SAMPLES):
                    key = mix(key) + samples[:, i]
                found.append((row, doc_id, xxh3_128_digest(words.tobytes()), held.tobytes(), mix(key).view("i8")))
            types = {"row": pa.int64(), "doc_id": pa.int64(), "words": pa.binary(), "documents": pa.binary(), "bands": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types.values())], names=list(types))

    answers = repeated_shingles(texts, 1 + size.characters // RANGE)
    parts = texts.select(F.expr(f"row div {PART}").alias("part"), "row", "doc_id", "text").unionByName(answers, allowMissingColumns=True)
    placed = parts.repartition("part").sortWithinPartitions("part", F.col("row").asc_nulls_first())
    return placed.mapInArrow(run, "row long, doc_id long, words binary, documents binary, bands array<long>").withColumn("total", F.lit(total))


def _likely(texts: DataFrame, signed: DataFrame, banded: DataFrame) -> DataFrame:
    """``row, text, documents, total`` of the documents that share a band with another one."""
    members = banded.select("row", F.posexplode("bands").alias("band", "key")).select("row", F.xxhash64("band", "key").alias("key"))
    shared = members.groupBy("key").agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first != last")
    rows = saved(members.join(shared, "key", "left_semi").select("row").distinct())
    return texts.select("row", "text").join(signed.select("row", "documents", "total").join(rows, "row", "left_semi"), "row")


def compared(blocks: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links ``(a, b)`` between the groups of near duplicates that share a block, from ``block, row, group``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(groups: list[int], sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            found = np.array(near_links(groups, sets, threshold), "i8").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        last, groups, sets = None, [], []
        for batch in batches:
            for block, group, text, documents, total in zip(*[c.to_pylist() for c in batch.columns]):
                if block != last:
                    if len(sets) > 1:
                        yield links(groups, sets)
                    last, groups, sets = block, [], []
                groups.append(group)
                sets.append(weighted(word_hashes(text), np.frombuffer(documents, "u4"), total))
        if len(sets) > 1:
            yield links(groups, sets)

    placed = blocks.join(texts, "row").select("block", "group", "text", "documents", "total")
    return placed.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def _members(banded: DataFrame, labels: list[DataFrame], start: int, bands: int) -> DataFrame:
    """``row, group, band, key`` of each document in some of the bands."""
    grouped = _relabelled(banded.withColumn("group", F.col("row")), "group", labels)
    return grouped.select("row", "group", F.posexplode(F.slice("bands", start + 1, bands)).alias("band", "key"))


def _once(buckets: DataFrame) -> DataFrame:
    """One of the buckets that hold the same documents; ``n`` counts them and ``rows`` is their hash."""
    first = buckets.groupBy("n", "rows").agg(F.min(F.struct(*[c for c in buckets.columns if c not in ("n", "rows")])).alias("x"))
    # saved, so that the join is free to split a large bucket over several tasks
    return saved(first.select("n", "x.*"))


def _blocks(members: DataFrame) -> DataFrame:
    """``block, row, group``: the buckets of several groups, cut into blocks that all hold the bucket's centre."""
    rank = F.xxhash64("row", "band")
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("rows"), F.min_by("row", rank).alias("centre"), F.min("group").alias("one"), F.max("group").alias("other")
    )
    parts = F.ceil(F.col("n") / BLOCK)
    part = F.when(F.col("row") == F.col("centre"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(rank, parts)))
    placed = members.join(_once(buckets.where("one != other").drop("one", "other")), ["band", "key"])
    return placed.select("row", "group", "band", "key", F.explode(part).alias("part")).select(F.xxhash64("band", "key", "part").alias("block"), "row", "group")


def _block_pairs(members: DataFrame) -> DataFrame:
    """``block, row, group``: every two blocks of the larger buckets that hold several groups.

    The documents of a bucket's largest group have blocks of their own, which don't meet each other.
    """
    sizes = members.groupBy("band", "key", "group").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("rows"))
    buckets = sizes.groupBy("band", "key").agg(F.sum("n").alias("n"), F.bit_xor("rows").alias("rows"), F.max_by("group", "n").alias("main"), F.max("n").alias("mains"))
    placed = members.join(_once(buckets.where((F.col("n") > BLOCK) & (F.col("mains") < F.col("n")))), ["band", "key"])
    others, mains = F.ceil((F.col("n") - F.col("mains")) / BLOCK), F.ceil(F.col("mains") / BLOCK)
    own = F.when(F.col("group") == F.col("main"), F.col("others") + F.pmod(F.xxhash64("row"), "mains")).otherwise(F.pmod(F.xxhash64("row"), "others"))
    placed = placed.withColumns({"others": others, "mains": mains}).withColumn("own", own)
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("own") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1)
    pairs = placed.select("row", "group", "band", "key", "own", F.explode(met).alias("met")).where("own != met")
    return pairs.select(F.xxhash64("band", "key", F.least("own", "met"), F.greatest("own", "met")).alias("block"), "row", "group")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: ``row, doc_id, class_id, class_size, kept``.

    ``class_id`` is the smallest id of the class; of each class, the first row
    with that id is kept.
    """
    return near_classes(saved(numbered(docs, id_col, text_col)), threshold)


def near_classes(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The same for numbered texts that are saved."""
    signed = saved(band_keys(texts))
    distinct = saved(signed.where("words is not null").groupBy("words").agg(F.min("row").alias("row")))
    banded = saved(signed.join(distinct.select("row"), "row").select("row", "bands"))
    likely = saved(_likely(texts, signed, banded))

    labels: list[DataFrame] = []  # each look adds labels for the groups that were there before it
    for start in range(0, BANDS, BANDS // 2):
        blocks = _blocks(_members(banded, labels, start, BANDS // 2))
        labels.append(linked_groups(compared(blocks, likely, threshold)))
    rest = saved(_block_pairs(_members(banded, labels, 0, BANDS)))
    if not rest.isEmpty():
        labels.append(linked_groups(compared(rest, likely, threshold)))
    return _classes(signed, distinct, labels)


def _relabelled(df: DataFrame, column: str, labels: list[DataFrame]) -> DataFrame:
    for table in labels:
        df = relabelled(df, column, table)
    return df


def _classes(signed: DataFrame, distinct: DataFrame, labels: list[DataFrame]) -> DataFrame:
    first = _relabelled(distinct.select("words", F.col("row").alias("first")), "first", labels)
    classed = saved(
        signed.select("row", "doc_id", "words").join(saved(first), "words", "left").select("row", "doc_id", F.coalesce("first", "row").alias("class"))
    )
    order = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = saved(classed.groupBy("class").agg(order.alias("best"), F.count(F.lit(1)).alias("class_size")))
    return classed.join(groups, "class").select(
        "row", "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, columns unchanged."""
    return without_rows(docs, lambda texts: near_classes(texts).where(~F.col("kept")))
