r"""Finding and masking personal data by weak supervision.

Patterns propose spans of a text.  Spans of four kinds are certain once their
check passes (``email``, ``ip``, ``card``, ``phone``) and are always reported.
The rest (numbers that fail a check, tokens that look like keys) are judged by
labelers that vote yes, no or abstain:

* the form labeler knows the strict form of each kind,
* the gazetteer labeler knows issuers, key prefixes and reserved addresses,
* the context labeler looks for cue words close to the span.

Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is.  Its posteriors then serve as soft labels for the
final span classifier, naive Bayes over the span's shape and surroundings.
Only the pattern and feature counts, whose number the code bounds, reach the
driver; all else is column expressions, and no text is shuffled.

Null and empty texts have no spans.  Positions count code points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "key"]
BASE_KINDS = KINDS[:4]

# A span starts where its run of characters starts, or right behind the last span; possessive loops keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "key": r"(?<![A-Za-z0-9_=/+-])(?=[A-Za-z_=/+-]*[0-9])(?=[0-9_=/+-]*[A-Za-z])[A-Za-z0-9_=/+-]{16,}+",
}
#: What a text must hold before the pattern is worth trying.
HINTS = {
    "email": r"@[A-Za-z0-9-]+\.",
    "ip": r"[0-9]\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){8}",
    "phone": r"\+[0-9]",
    "key": r"[A-Za-z0-9_=/+-]{16}",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CUES = {
    "email": "mail|contact|write",
    "ip": "server|host|address|login",
    "card": "card|visa|credit|payment|account",
    "phone": "phone|call|mobile|fax|dial",
    "key": "key|token|secret|password|credential",
}
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[2-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "key": r"^(?:AKIA|ASIA|ghp_|gho_|sk_|pk_|xox|AIza|password=|token=|secret=|api_?key=)",
}
KEY_FORM = r"^(?:[A-Z0-9]{20}|[0-9a-f]{32,}|[a-z_]+=.+)$"
SPAN = "array<struct<start:int,end:int,kind:int,value:string,around:string>>"
LABELERS = ["form", "gazetteer", "context"]
AROUND = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.struct(F.coalesce(d.try_cast("int"), F.lit(0)).alias("d"), (i % 2 == 1).alias("twice"))),
        F.lit(0),
        lambda n, x: n + F.when(~x.twice, x.d).when(x.d > 4, 2 * x.d - 9).otherwise(2 * x.d),
    )
    return total % 10 == 0


def _is_valid(kind: int, value: Column) -> Column:
    """The kind's own check, for the kinds that have one."""
    name = KINDS[kind]
    if name == "email":
        return F.lit(True)
    if name == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if name == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(value)).otherwise(False)
    if name == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(False)


def _proposed(text: Column, kind: int) -> Column:
    """All leftmost non-overlapping matches of one kind's pattern, with their places."""
    name = KINDS[kind]
    # \G ties each match to the end of the last one, so the skipped text and the span cover everything up to there
    pattern = F.lit(rf"(?s)\G(.*?)({PATTERNS[name]})")
    both = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("skipped"), F.regexp_extract_all(text, pattern, F.lit(2)).alias("value"))
    none = F.array().cast(SPAN)

    def add(seen: Column, hit: Column) -> Column:
        start = seen.at + F.length(hit.skipped)
        end = start + F.length(hit.value)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), hit.value.alias("value"), F.lit("").alias("around"))
        return F.struct(end.alias("at"), F.concat(seen.spans, F.array(span)).alias("spans"))

    found = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen.spans)
    return F.when(text.rlike(HINTS[name]), found).otherwise(none)


def _checked(text: Column, kind: int, valid: bool) -> Column:
    """The matches of one kind that pass its check, or those that fail it."""
    return F.filter(_proposed(text, kind), lambda s: _is_valid(kind, s.value) == valid)


def _with_surroundings(spans: Column, text: Column) -> Column:
    def around(s: Column) -> Column:
        start = F.greatest(s.start - AROUND, F.lit(0))
        before = F.substr(text, start + 1, s.start - start)
        after = F.substr(text, s.end + 1, F.lit(AROUND))
        return F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), s.value.alias("value"), F.lower(F.concat(before, F.lit(" "), after)).alias("around"))

    return F.transform(spans, around)


def _if_hinted(text: Column, spans: Column) -> Column:
    """Spare the patterns the texts without a digit or an at sign, which have no spans of any kind."""
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """The certain spans: matches of the four base kinds that pass their check."""
    return _if_hinted(text, F.concat(*[_checked(text, k, True) for k in range(len(BASE_KINDS))]))


def other_spans(text: Column) -> Column:
    """The uncertain spans: matches that fail their check, and tokens that look like keys."""
    failing = [F.filter(_checked(text, k, False), lambda s: F.length(_digits(s.value)) >= 9) for k in range(len(BASE_KINDS)) if KINDS[k] != "email"]
    return _if_hinted(text, _with_surroundings(F.concat(*failing, _proposed(text, KINDS.index("key"))), text))


def _by_kind(kind: Column, tests: list[Column]) -> Column:
    return reduce(lambda seen, k: seen.when(kind == k, tests[k]), range(1, len(KINDS)), F.when(kind == 0, tests[0]))


def votes(span: Column) -> list[Column]:
    """Each labeler's vote on a span: 1 yes, 0 no, 2 abstains."""
    form = _by_kind(span.kind, [_is_valid(k, span.value) if k < len(BASE_KINDS) else span.value.rlike(KEY_FORM) for k in range(len(KINDS))])
    known = _by_kind(span.kind, [span.value.rlike(GAZETTEER[k]) for k in KINDS])
    cued = _by_kind(span.kind, [span.around.rlike(CUES[k]) for k in KINDS])
    return [form.cast("int"), known.cast("int"), F.when(cued, 1).otherwise(2)]


def features(span: Column) -> Column:
    """What the final classifier sees: the kind with the value's length, make-up and surroundings."""
    n_digits = F.length(_digits(span.value))
    seen = [
        F.least(F.length(span.value), F.lit(48)),
        F.least(n_digits, F.lit(24)),
        F.floor(8 * n_digits / F.greatest(F.length(span.value), F.lit(1))),
        span.value.rlike("[a-z]").cast("int") + 2 * span.value.rlike("[A-Z]").cast("int") + 4 * span.value.rlike("[_=+/ .()-]").cast("int"),
        span.around.rlike("[0-9]").cast("int"),
    ]
    return F.array(*[F.concat_ws(":", F.lit(str(i)), span.kind.cast("string"), x.cast("string")) for i, x in enumerate(seen)])


@dataclass
class SpanModel:
    """What the fit leaves: labeler reliabilities and the classifier's log-odds by feature."""

    prior: float = 0.0
    odds: dict[str, float] = field(default_factory=dict)
    reliability: dict[str, float] = field(default_factory=dict)

    def accepts(self, span: Column) -> Column:
        if not self.odds:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for pair in sorted(self.odds.items()) for x in pair])
        return F.aggregate(features(span), F.lit(float(self.prior)), lambda n, f: n + F.coalesce(table[f], F.lit(0.0))) >= 0


def estimate_reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[list[float]]]:
    """Expectation-maximisation over vote patterns.

    Returns the share of true spans, and for each labeler its chance to vote
    yes on a true and on a false span.  An abstention says nothing.
    """
    share, chances = 0.5, [[0.8, 0.2] for _ in LABELERS]
    for _ in range(rounds):
        weights = {v: posterior(v, share, chances) * n for v, n in counts.items()}
        total = sum(counts.values())
        share = (1 + sum(weights.values())) / (2 + total)
        for i in range(len(LABELERS)):
            for truth in (0, 1):
                w = {v: weights[v] if truth == 0 else n - weights[v] for v, n in counts.items() if v[i] != 2}
                start = (4.0, 1.0) if truth == 0 else (1.0, 4.0)  # labelers count as better than chance until data says otherwise
                chances[i][truth] = (start[0] + sum(x for v, x in w.items() if v[i] == 1)) / (5 + sum(w.values()))
    return share, chances


def posterior(pattern: tuple[int, ...], share: float, chances: list[list[float]]) -> float:
    """The probability that a span with these votes is true."""
    true, false = share, 1 - share
    for vote, (yes, wrong) in zip(pattern, chances):
        if vote != 2:
            true, false = true * (yes if vote else 1 - yes), false * (wrong if vote else 1 - wrong)
    return true / (true + false)


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from all documents which uncertain spans are personal data."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = docs.select(F.explode(other_spans(text)).alias("s"))
    voted = spans.select(F.array(*votes(F.col("s"))).alias("votes"), features(F.col("s")).alias("features"))
    # at most 27 vote patterns times the bounded feature values
    seen = voted.select("votes", F.explode("features").alias("feature")).groupBy("votes", "feature").count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in seen:
        if r.feature.startswith("0:"):
            patterns[tuple(r.votes)] = patterns.get(tuple(r.votes), 0) + r["count"]
    if not patterns:
        return SpanModel()
    share, chances = estimate_reliabilities(patterns)
    true: dict[str, float] = {}
    false: dict[str, float] = {}
    for r in seen:
        p = posterior(tuple(r.votes), share, chances)
        true[r.feature] = true.get(r.feature, 0.0) + p * r["count"]
        false[r.feature] = false.get(r.feature, 0.0) + (1 - p) * r["count"]
    n_true = sum(posterior(v, share, chances) * n for v, n in patterns.items())
    n_false = sum(patterns.values()) - n_true
    odds = {f: math.log((true[f] + 0.5) / (n_true + 1)) - math.log((false[f] + 0.5) / (n_false + 1)) for f in true}
    return SpanModel(math.log((n_true + 0.5) / (n_false + 0.5)), odds, {name: c[0] for name, c in zip(LABELERS, chances)})


def find_spans(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``_base`` and ``_spans``: certain spans, and those with the accepted ones, by start and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def place(s: Column) -> Column:
        return F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))

    both = docs.withColumn("_base", F.array_sort(F.transform(base_spans(text), place)))
    accepted = F.filter(other_spans(text), lambda s: model.accepts(s) & ~F.exists("_base", lambda b: (b.start < s.end) & (s.start < b.end)))
    return both.withColumn("_spans", F.array_sort(F.concat("_base", F.transform(accepted, place))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of the base spans, and all spans."""
    found = find_spans(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), fit_span_model(docs))

    def count(kind: int) -> Column:
        return F.size(F.filter("_base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{BASE_KINDS[kind]}")

    counts = [count(k) for k in range(len(BASE_KINDS))]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("_base")), 256).alias("base_sha256"), spans_text(F.col("_spans")).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; texts without spans, and nulls, stay as they are.

    Where spans overlap, the first is masked whole and the rest from where it ends.
    """
    # the row travels as one column, so no column of its own can be mistaken for the spans
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    found = find_spans(rows, fit_span_model(docs, text_col), "_text")
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    text = F.col("_text")
    # the end of what is masked before each span, then the text between and the mask
    ends = F.aggregate(
        "_spans",
        F.array(F.lit(0)),
        lambda seen, s: F.concat(seen, F.array(F.greatest(F.element_at(seen, -1), s.end))),
    )
    marked = found.withColumn("_ends", ends)
    pieces = F.transform(
        "_spans",
        lambda s, i: F.concat(F.substr(text, F.get("_ends", i) + 1, F.greatest(s.start - F.get("_ends", i), F.lit(0))), F.get(names, s.kind)),
    )
    masked = F.concat(F.array_join(pieces, ""), F.substr(text, F.element_at("_ends", -1) + 1))
    whole = F.when(F.size("_spans") > 0, masked).otherwise(text)
    return marked.select(*[whole.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns])
