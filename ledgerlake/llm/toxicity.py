"""Toxicity by class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary documents, spell out words: each
character's likelihood depends on the four before it.  Absolute discounting
takes a fixed amount off every count and hands it to counts that both classes
share and that come from the whole corpus.  So rare spellings are equally
likely in both models and say nothing, while an insult, or a new word that
begins like one, is much likelier in the toxic model.

A document's evidence is the difference of the two log-likelihoods over its
distinct words, divided by their number.  Every word's difference is taken less a margin and counts only
above zero: ordinary words differ a little by chance, and thousands of them
would drown the few that matter.  As the evidence is a mean, a long document
isn't likelier to be rejected than a short one.  A logistic curve turns it into
a probability.  The curve is fitted on the labelled documents, each quarter of
them scored by models learnt from the other three.

Null texts are empty.  Empty texts, and texts without a suspicious word, get
the score of no evidence, which is low.  Without labels of both classes every
score is the share of toxic labels (0 if there are none).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, saved

WORD = re.compile(r"\w+")
#: How many characters a likelihood looks back.
ORDER = 4
DISCOUNT = 3.0
#: How many counts the shared distribution is worth at least.
SHARED = 100
#: What a word's log-likelihoods have to differ by before it counts.
MARGIN = 1.5
#: Added to every length, so that one word in a very short text isn't enough by chance.
LEAST_WORDS = 20
THRESHOLD = 0.3
#: The models are fitted on about this many labelled documents at most, chosen by a hash of their ids.
MAX_LABELLED = 40_000
#: The labelled documents are cut into so many parts to fit the curve.
PARTS = 4
#: Differences of log-likelihoods below this are left out of the models.
NEGLIGIBLE = 0.01
#: How many words a worker remembers.
REMEMBERED = 500_000


def spelling(word: str) -> list[str]:
    """Each character of a word and its end, with up to ``ORDER`` characters before it."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER) : i + 1] for i in range(1, len(marked))]


@dataclass
class ToxicityModel:
    """By how much the log-likelihoods of a spelling differ between the classes, and the logistic curve.

    ``ratios`` holds spellings; ``others`` holds beginnings, for spellings that neither class has often.
    """

    ratios: dict[str, float] = field(default_factory=dict)
    others: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    offset: float = -30.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        """What a word adds to the evidence."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            total = 0.0
            for s in spelling(word):
                found = self.ratios.get(s)
                total += self.others.get(s[:-1], 0.0) if found is None else found
            self.known[word] = max(0.0, total - MARGIN)
        return self.known[word]

    def evidence(self, text: str) -> float:
        """The difference of the log-likelihoods per hundred distinct words; 0 for no evidence."""
        words = set(WORD.findall(text.lower()))
        return 100 * sum(map(self.word, words)) / (len(words) + LEAST_WORDS)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * evidence + self.offset))))


def spelling_counts(texts: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """``spelling, n`` and the integer columns ``groups``: how often each spelling stands in distinct words of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple, Counter[str]] = {}
        for batch in batches:
            for text, *group in zip(*[batch.column(c).to_pylist() for c in ("text", *groups)]):
                words.setdefault(tuple(group), Counter()).update(set(WORD.findall(text.lower())))
            if sum(map(len, words.values())) > REMEMBERED:
                yield counted(words)
                words = {}
        yield counted(words)

    def counted(words: dict[tuple, Counter[str]]) -> pa.RecordBatch:
        rows = []
        for group, found in words.items():
            spellings: Counter[str] = Counter()
            for word, n in found.items():
                for s in spelling(word):
                    spellings[s] += n
            rows += [(s, n, *group) for s, n in spellings.items()]
        columns = list(zip(*rows)) or [()] * (2 + len(groups))
        kinds = [pa.string(), pa.int64(), *[pa.int32() for _ in groups]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["spelling", "n", *groups])

    schema = ", ".join(["spelling string, n long", *[f"{g} int" for g in groups]])
    return texts.select("text", *groups).mapInArrow(run, schema).groupBy("spelling", *groups).agg(F.sum("n").alias("n"))


def labelled_sample(texts: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """``text, toxic, part`` of the labelled documents, thinned by a hash of the id to about ``most``; near copies count once."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(most / n * (1 << 30))))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    named = texts.join(known, "doc_id").select("doc_id", "text", "toxic", words.alias("words"))
    # near copies mostly share their least run of three words: one of them is enough, or their topic would look toxic
    family = F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))))
    families = named.withColumn("family", F.coalesce(family, F.lit(0))).groupBy("family", "toxic")
    part = F.pmod(F.xxhash64("family"), F.lit(PARTS)).cast("int").alias("part")
    return families.agg(F.min(F.struct("doc_id", "text")).alias("first")).select("first.text", "toxic", part)


def fit_toxicity(texts: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) names; shared counts come from all ``texts``."""
    sample = saved(labelled_sample(texts, labels, most))
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_ordinary:
        share = n_toxic / max(1, n_toxic + n_ordinary)
        return ToxicityModel(offset=math.log((share + 1e-9) / (1 - share + 1e-9)))
    *others, model = _class_models(sample, texts)
    model.slope, model.offset = _logistic(sample, others)
    return model


def _class_models(sample: DataFrame, texts: DataFrame) -> list[ToxicityModel]:
    """A model for the documents of each part, learnt from the other parts, and one learnt from all."""
    beginning = F.expr("left(spelling, length(spelling) - 1)").alias("beginning")
    found = spelling_counts(sample, ("toxic", "part")).withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(PARTS)))).where("model != part")
    classes = {"toxic": F.col("toxic") == 1, "ordinary": F.col("toxic") == 0}
    counts = saved(found.groupBy("model", "spelling", beginning).agg(*[F.coalesce(F.sum(F.when(is_class, F.col("n"))), F.lit(0)).alias(c) for c, is_class in classes.items()]))
    freed = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in classes]
    begun = saved(counts.groupBy("model", "beginning").agg(*[F.sum(c).alias(f"{c}_all") for c in classes], *freed))

    # a spelling without the discount's counts in either class is as likely as its beginning makes it
    often = counts.where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT))
    corpus = saved(spelling_counts(texts))
    after = corpus.groupBy(beginning).agg(F.sum("n").alias("n_all"))
    shared = often.join(corpus, "spelling").join(after, "beginning").join(begun, ["model", "beginning"])

    def likelihood(c: str, own: Column | float, share: Column | float) -> Column:
        return F.log((own + (F.col(f"{c}_freed") + SHARED) * share) / (F.col(f"{c}_all") + SHARED))

    spelled = [likelihood(c, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)), F.col("n") / F.col("n_all")) for c in classes]
    other = [likelihood(c, 0.0, 1.0) for c in classes]
    models = [ToxicityModel() for _ in range(PARTS + 1)]
    # both are bounded by the sample
    for r in shared.select("model", "spelling", (spelled[0] - spelled[1]).alias("ratio")).toLocalIterator():
        models[r.model].ratios[r.spelling] = r.ratio
    for r in begun.select("model", "beginning", (other[0] - other[1]).alias("ratio")).where(F.abs("ratio") > NEGLIGIBLE).toLocalIterator():
        models[r.model].others[r.beginning] = r.ratio
    return models


def _logistic(sample: DataFrame, models: list[ToxicityModel]) -> tuple[float, float]:
    """Fit the curve to counts of evidence rounded to tenths."""
    shipped = sample.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column("text").to_pylist(), batch.column("part").to_pylist()
            found = [round(10 * shipped.value[part].evidence(text)) for text, part in zip(texts, parts)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column("toxic")], names=["tenths", "toxic"])

    bins = sample.mapInArrow(run, "tenths int, toxic int").groupBy("tenths").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    x = np.array([r.tenths / 10 for r in bins])
    n = np.array([r.n for r in bins], "f8")
    toxic = np.array([r.toxic for r in bins], "f8")
    slope, offset = 0.0, math.log((toxic.sum() + 1) / (n.sum() - toxic.sum() + 1))
    for _ in range(100):  # Newton's method, with a weak pull of the slope towards 0
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = n * p * (1 - p) + 1e-9
        gradient = np.array([((toxic - n * p) * x).sum() - 0.1 * slope, (toxic - n * p).sum()])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(hessian, gradient)
        step *= min(1.0, 2.0 / max(1e-12, abs(step).max()))
        slope, offset = slope + step[0], offset + step[1]
        if abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


def toxicity_scores(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row, doc_id, score`` for each row of ``texts``."""
    shipped = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shipped.value.score(shipped.value.evidence(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(scores, pa.float64())], names=["row", "doc_id", "score"])

    return texts.select("row", "doc_id", "text").mapInArrow(run, "row long, doc_id long, score double")


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _fitted(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(numbered(docs), labels.where(~in_held_out_fold(F.col("doc_id"))))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and ``row`` for each document; the held-out fold's labels aren't used."""
    return toxicity_scores(numbered(docs), _fitted(docs, labels)).select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "row"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be toxic, columns unchanged."""
    shipped = docs.sparkSession.sparkContext.broadcast(_fitted(docs, labels))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shipped.value
            yield batch.filter(pa.array([model.score(model.evidence(t or "")) < THRESHOLD for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
