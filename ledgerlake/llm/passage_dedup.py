"""Removing passages that repeat across documents, by sliding sentence spans.

A text is cut into sentences that together are the whole text.  From every
sentence on, and back from every sentence, the shortest run that is long enough
is hashed (128 bits, blanks at the ends of a sentence don't count) and joined
with the runs of all documents; together these runs cover every repeated
stretch of sentences that is long enough.  The first place where a run stands
keeps it; sentences covered by any later one are removed.  Places are ordered
by the row of the document, then by position.

A run is long enough with 20 words, or with three sentences and 60 characters;
shorter ones count as chance and stay.  So does a part of a sentence that is
otherwise different.  Null and empty texts have no runs.  Of repeated rows the
first stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlake.llm.common import numbered, saved

RUN_WORDS = 20
RUN_SENTENCES = 3
RUN_CHARS = 60
#: A sentence ends behind its closing marks, or with its line, and takes the blanks that follow.
SENTENCE = re.compile(r"[^.!?。！？\n]*[.!?。！？\n]+\s*|[^.!?。！？\n]+")
WORD = re.compile(r"\w+")
ROWS_AT_ONCE = 256


def sentence_runs(text: str) -> Iterator[tuple[int, int, bytes]]:
    """The number of the first sentence, the number behind the last, and the hash, of each shortest run that is long enough."""
    said = [s.strip() for s in SENTENCE.findall(text)]
    words = [0, *accumulate(len(WORD.findall(s)) for s in said)]
    chars = [0, *accumulate(len(s) + 1 for s in said)]

    def enough(start: int, end: int) -> bool:
        return words[end] - words[start] >= RUN_WORDS or (end - start >= RUN_SENTENCES and chars[end] - chars[start] > RUN_CHARS)

    spans, start = set(), 0
    for end in range(1, len(said) + 1):
        while enough(start, end):  # the shortest run from each start ends here
            spans.add((start, end))
            start += 1
        if start and enough(start - 1, end):  # the shortest run back from this end
            spans.add((start - 1, end))
    for start, end in sorted(spans):
        yield start, end, xxh3_128_digest("\n".join(said[start:end]))


def without_runs(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the sentences of the runs, and how many sentences went."""
    gone = {i for start, end in runs for i in range(start, end)}
    said = SENTENCE.findall(text)
    return "".join(s for i, s in enumerate(said) if i not in gone), len(gone)


def _runs(texts: DataFrame) -> DataFrame:
    """``row, at, end, high, low, again`` for each run; ``again`` marks runs that stood earlier in the same text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                rows, places, ends, hashes, again = [], [], [], [], []
                for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                    seen = set()
                    for at, end, h in sentence_runs(text):
                        rows.append(row)
                        places.append(at)
                        ends.append(end)
                        hashes.append(h)
                        again.append(h in seen)
                        seen.add(h)
                halves = pa.Array.from_buffers(pa.int64(), 2 * len(hashes), [None, pa.py_buffer(b"".join(hashes))]).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(places, pa.int32()), pa.array(ends, pa.int32()), pa.array(halves[::2]), pa.array(halves[1::2]), pa.array(again, pa.bool_())],
                    names=["row", "at", "end", "high", "low", "again"],
                )

    return texts.select("row", "text").mapInArrow(run, "row long, at int, end int, high long, low long, again boolean")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row, doc_id, n_removed, removed_runs, text``.

    ``removed_runs`` lists the first sentences of the repeated runs, and
    ``text`` is what stays.
    """
    texts = saved(numbered(docs, id_col, text_col))
    runs = _runs(texts)
    first = runs.where(~F.col("again"))
    # saved, so that the join is free to split a run that very many documents share
    repeated = saved(first.groupBy("high", "low").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    later = runs.join(repeated, ["high", "low"], "left").where(F.col("again") | (F.col("row") != F.col("first")))
    removed = saved(later.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("at", "end"))).alias("runs")))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                runs = [r and [(x["at"], x["end"]) for x in r] for r in batch.column("runs").to_pylist()]
                done = [without_runs(t, r) if r else (t, 0) for t, r in zip(batch.column("text").to_pylist(), runs)]
                starts = pa.array([r and sorted({at for at, _ in r}) for r in runs], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), pa.array([n for _, n in done], pa.int64()), starts, pa.array([t for t, _ in done], pa.string())],
                    names=["row", "doc_id", "n_removed", "removed_runs", "text"],
                )

    return texts.join(removed, "row", "left").select("row", "doc_id", "runs", "text").mapInArrow(
        clean, "row long, doc_id long, n_removed long, removed_runs array<int>, text string"
    )
