"""Importance resampling: draw the documents that look most like a target collection.

Features are all runs of one to three consecutive words, hashed into buckets.
A bucket's gain is the log-ratio of its smoothed shares in the target and in
the documents, in thousandths; a document's weight is the sum of the gains of
its features.  Adding Gumbel noise to the weights and taking the highest scores
draws without replacement, in proportion to the importance of each document.
The noise comes from a hash of the id, so a draw can be repeated.

Texts go through Arrow kernels a batch at a time: they are split into words,
the words become dictionary indices, and neighbouring indices form the runs.
Only distinct runs are hashed.  Bucket totals are added up within each task
before they are shuffled, and reach the driver as one row per bucket.

Letters A to Z are lower-cased; words consist of digits, letters a to z and all
characters beyond ASCII.  Null and empty texts have no features and the weight
0.  Documents with too few words, or without an id, are scored (without an id:
the score is null) but never drawn.  Equal scores go by the smaller id, then by row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, saved
from ledgerlake.operators.ranking import global_rank

#: What stands between words, once A to Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTHS = 3
BUCKETS = 10_000
#: Texts are taken in groups of about this many characters, and runs hashed so many at a time, which bounds a task's memory.
PART = 1 << 21


def _continued(checks: np.ndarray, tails: list[bytes], which: np.ndarray) -> np.ndarray:
    """The CRC-32 of each text behind ``checks`` followed by ``tails[which]``."""
    out = np.empty(len(which), "u4")
    for at in range(0, len(which), PART):
        part = slice(at, at + PART)
        out[part] = np.fromiter(map(crc32, map(tails.__getitem__, which[part].tolist()), checks[part].tolist()), "u4")
    return out


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, the place of its text and the bucket of every run of words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")  # a text that begins or ends between words gives an empty one
    coded, owner = words.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    word, known = coded.indices.to_numpy().astype("i8"), coded.dictionary.cast(pa.binary()).to_pylist()
    checks = _continued(np.zeros(len(known), "u4"), known, np.arange(len(known)))
    yield owner, checks[word] % buckets

    following = [b" " + w for w in known]
    run = word
    for width in range(2, WIDTHS + 1):
        n = max(0, len(word) - width + 1)
        inside = owner[:n] == owner[len(owner) - n :]
        pairs = pa.array((run[:n] * len(known) + word[len(word) - n :])[inside]).dictionary_encode()
        distinct, places = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
        checks = _continued(checks[distinct // max(1, len(known))], following, distinct % max(1, len(known)))
        yield owner[:n][inside], checks[places] % buckets
        run = np.zeros(n, "i8")
        run[inside] = places


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows so that their texts stay small; a very long text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + PART, side="right")))
            yield batch.slice(start, end - start)
            start = end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for part in _parts(batches):
            for _, found in run_buckets(part.column("text"), buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, "i8")
    for r in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n)))) for s, t in zip(source.tolist(), target.tolist())], "i8")


def weighted_documents(texts: DataFrame, gains: np.ndarray) -> DataFrame:
    """``row, doc_id, n_words, n_features, weight`` of each numbered text."""
    shipped = texts.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            features, weight, n_words = np.zeros(len(part), "i8"), np.zeros(len(part), "i8"), None
            for owner, found in run_buckets(part.column("text"), len(shipped.value)):
                features += np.bincount(owner, minlength=len(part))
                n_words = features.copy() if n_words is None else n_words
                if len(owner):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    weight[owner[first]] += np.add.reduceat(shipped.value.take(found), first)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), *map(pa.array, (n_words, features, weight))], names=["row", "doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(run, "row long, doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, rounded down, from a hash of the seed and the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every row of ``docs`` with its weight; ``rank`` counts the drawn ones from 1 and is null for the rest.

    Returns ``doc_id, n_features, weight, score, rank``.  ``percent`` of the
    documents with at least ``least_words`` words are drawn.  ``target`` needs
    only a ``text`` column.
    """
    texts = numbered(docs)
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(F.coalesce("text", F.lit("")).alias("text"))))
    scored = saved(weighted_documents(texts, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(eligible).count() * percent // 100
    ranked = global_rank(scored.where(eligible), [F.col("score").desc(), F.col("doc_id"), F.col("row")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
