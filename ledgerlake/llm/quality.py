r"""Document quality by weak supervision.

Rules look at a document's statistics and vote good, bad or abstain.
Expectation-maximisation over the counts of vote patterns estimates how each
rule votes on good and on bad documents, without any labels.  The posterior
probability of good quality decides, not a rule alone; only texts under 50
words, or with more than half of their words in repeated windows, fail always.

Words are stretches without blanks; a null text is empty and fails.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, saved

WORD = re.compile(r"[^ \t-\r]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
LONE_SYMBOL = re.compile(r"(?<![^ \t-\r])[#*$%&|<>]+(?![^ \t-\r])")
MARK = re.compile(r"[^\w\s]")
GOOD, BAD, ABSTAIN = 1, 0, 2

#: The most that a rule may vote bad on good documents.
FALSE_ALARMS = 0.005

#: Each rule compares a share with two bounds: bad from the one on, good up to the other, else it abstains.
RULES = {
    "repeated_windows": (0.3, 0.1),
    "repeated_neighbours": (0.15, 0.05),
    "repeated_lines": (0.3, 0.0),
    "symbols_per_word": (0.1, 0.02),
    "marks_per_word": (0.8, 0.4),
    "capitals": (0.4, 0.2),
    "lone_symbols": (0.15, 0.05),
}


def text_statistics(text: str) -> dict[str, int]:
    """Counts over the whole text."""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0  # words before this place are counted
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(SYMBOL.findall(text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "n_lines": len(lines),
        "n_same_neighbours": sum(map(str.__eq__, words, words[1:])),
        "n_lone_symbols": len(LONE_SYMBOL.findall(text)),
        "n_marks": len(MARK.findall(text)),
        "n_capitals": sum(map(str.isupper, text)) if not text.islower() else 0,
    }


def rule_votes(s: dict[str, int]) -> list[int]:
    """The vote of each rule in ``RULES`` on a document's statistics."""
    n = max(1, s["n_words"])
    shares = {
        "repeated_windows": s["n_repeat_words"] / n,
        "repeated_neighbours": s["n_same_neighbours"] / n,
        "repeated_lines": s["n_dup_lines"] / max(5, s["n_lines"]),  # a few lines say little
        "symbols_per_word": s["n_symbols"] / n,
        "marks_per_word": s["n_marks"] / n,
        "capitals": s["n_capitals"] / max(1, s["word_chars"]),
        "lone_symbols": s["n_lone_symbols"] / n,
    }
    return [BAD if shares[r] > bad else GOOD if shares[r] <= good else ABSTAIN for r, (bad, good) in RULES.items()]


REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def document_votes(docs: DataFrame) -> DataFrame:
    """``row, doc_id``, the reported statistics and ``votes`` (one digit per rule) for each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t) for t in batch.column("text").to_pylist()]
            votes = pa.array(["".join(map(str, rule_votes(s))) for s in stats], pa.string())
            counts = [pa.array([s[c] for s in stats], pa.int64()) for c in REPORTED]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *counts, votes], names=["row", "doc_id", *REPORTED, "votes"])

    return numbered(docs).mapInArrow(run, f"row long, doc_id long, {', '.join(f'{c} long' for c in REPORTED)}, votes string")


def quality_posteriors(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Expectation-maximisation: the probability of good quality for each vote pattern.

    For each rule it estimates how often the rule votes bad on good and on bad
    documents, given that it votes.  Rules are written to be right about what
    they object to, so false alarms stay under ``FALSE_ALARMS``; without that
    bound the two groups found could differ in something else than quality.
    """
    false_alarms, hits = [FALSE_ALARMS] * len(RULES), [0.3] * len(RULES)
    share = 0.8
    found: dict[str, float] = {}
    for _ in range(rounds):
        for pattern in counts:
            good, bad = share, 1 - share
            for vote, wrong, hit in zip(map(int, pattern), false_alarms, hits):
                if vote != ABSTAIN:
                    good, bad = good * (wrong if vote == BAD else 1 - wrong), bad * (hit if vote == BAD else 1 - hit)
            found[pattern] = good / (good + bad)
        total = sum(counts.values())
        share = (8 + sum(found[p] * n for p, n in counts.items())) / (10 + total)
        for i in range(len(RULES)):
            good = {v: sum(found[p] * n for p, n in counts.items() if p[i] == str(v)) for v in (GOOD, BAD)}
            bad = {v: sum((1 - found[p]) * n for p, n in counts.items() if p[i] == str(v)) for v in (GOOD, BAD)}
            false_alarms[i] = min(FALSE_ALARMS, (good[BAD] + 0.01) / (good[GOOD] + good[BAD] + 10))
            hits[i] = min(0.95, max(0.05, (bad[BAD] + 3) / (bad[GOOD] + bad[BAD] + 10)))
    return found


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, statistics, ``base_failed``, ``kept`` and ``quality``, the posterior probability."""
    voted = saved(document_votes(docs))
    # three votes per rule: at most 3 ** 7 patterns
    posteriors = quality_posteriors({r.votes: r["count"] for r in voted.groupBy("votes").count().collect()})
    table = docs.sparkSession.createDataFrame(list(posteriors.items()) or [("", 0.0)], "votes string, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.join(F.broadcast(table), "votes").select(
        "doc_id", *REPORTED, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )
