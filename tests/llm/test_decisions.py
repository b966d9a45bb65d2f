"""Small made-up tables with copies, odd rows and empty tables for the operators whose results are judgements."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ledgerlake.llm import exact_dedup, licenses, near_dedup, packing, passage_dedup, personal_data, quality, toxicity, word_bpe
from ledgerlake.llm.common import numbered
from ledgerlake.llm.components import components
from ledgerlake.llm.shingles import word_hashes
from ledgerlake.sources import shared_root

SCHEMA = "doc_id long, text string, kept string, row string"


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def near_docs(spark):
    base = prose(1, 300)
    changed = [*base[:100], "other", *base[101:]]
    half = [*base[:150], *prose(2, 150)]
    texts = [" ".join(base), " ".join(changed).upper(), ", ".join(base), " ".join(half), "", None, "one two", "one two", "!!!"]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "alone by itself here", None, None)], SCHEMA)


def test_near_duplicates(near_docs):
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(near_docs).collect()}
    assert found == {0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 1), None: (None, 1)}
    kept = near_dedup.drop_near_duplicates(near_docs)
    assert kept.columns == near_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 3, 4, 5, 6, 8]


def star(spark, copies: int, edits: int):
    """One text, and copies of it with edits of their own: each is like the text, but no two copies are alike."""
    base, r = prose(3, 300), random.Random(4)
    texts = [base]
    for i in range(copies):
        copy = list(base)
        for at in r.sample(range(5, 295, 6), edits):
            copy[at] = f"edit{i}x{at}"
        texts.append(copy)
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")


def test_copies_that_only_resemble_their_original(spark):
    found = near_dedup.near_duplicates(star(spark, 400, 5)).collect()
    assert {(r.class_id, r.class_size) for r in found} == {(0, 401)}


def test_every_shingle_has_its_own_document_frequency(spark):
    """Shingles of two or three among 500 documents count as such, across parts and in texts that repeat them."""
    pair, three = prose(6, 20), prose(7, 5)
    texts = [prose(100 + i, 30) for i in range(500)]
    for i in (3, 490):
        texts[i] = [*texts[i], *pair]
    for i in (4, 200, 499):
        texts[i] = [*three, *texts[i], *three]
    rows = [(i * near_dedup.PART // 100, i, " ".join(t)) for i, t in enumerate(texts)]
    signed = near_dedup.band_keys(spark.createDataFrame(rows, "row long, doc_id long, text string").repartition(7)).collect()

    sets = [set(zip(*[t[i:] for i in range(5)])) for t in texts]
    held = Counter(s for found in sets for s in found)
    assert len(signed) == 500
    for r in signed:
        assert sorted(np.frombuffer(r.documents, "u4")) == sorted(held[s] for s in sets[r.doc_id])
    shingles, weights = near_dedup.weighted(word_hashes(" ".join(three)), np.array([3]), 500)
    assert len(shingles) == 1 and weights[0] == pytest.approx(1 - near_dedup.DAMPING * math.log(3) / math.log(500))


def test_all_groups_of_a_large_bucket_meet(spark):
    rows = [(i, max(i, 700), 0, 1) for i in range(1500)]  # a group of 701 documents, and 799 single ones
    met = near_dedup._block_pairs(spark.createDataFrame(rows, "row long, group long, band int, key long"))
    blocks = {}
    for r in met.collect():
        blocks.setdefault(r.block, set()).add(r.row)
    for row, group, *_ in rows:
        assert {r for r, g, *_ in rows if g != group} <= set().union(*(b for b in blocks.values() if row in b))


def test_components_of_a_path_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 150)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 150)}


def test_repeated_passages_go_from_later_documents(spark):
    passage = "This passage has been copied around. It says the same thing each time. Nobody knows who wrote it first. "
    rows = [(0, passage + "First one."), (1, "Own start here. " + passage + "Own end."), (2, passage * 2), (3, "A. B. C."), (4, "A. B. C."), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.text for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert found == {0: passage + "First one.", 1: "Own start here. Own end.", 2: "", 3: "A. B. C.", 4: "A. B. C.", 5: "", 6: ""}


@pytest.mark.parametrize("sentences", [1, 2, 20])
def test_repeated_passages_of_few_or_many_sentences(sentences):
    words = prose(5, 51)
    ends = {51 * (i + 1) // sentences for i in range(sentences)}
    passage = "".join(w + (". " if i in ends else " ") for i, w in enumerate(words, 1))
    first, later = "Own start. " + passage + "Own end.", "Another one. " + passage + "It ends."
    known = {h for *_, h in passage_dedup.sentence_runs(first)}
    repeated = [(at, end) for at, end, h in passage_dedup.sentence_runs(later) if h in known]
    assert passage_dedup.without_runs(later, repeated) == ("Another one. It ends.", sentences)


def test_licenses(spark):
    rows = [(0, "Some text.\nReleased under the MIT License.\nMore."), (1, "the license of the work"), (2, None), (3, licenses.NOTICES[1][1] + " Released under the MIT license")]
    found = {r.doc_id: [m.license for m in r.notices] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: [], 2: [], 3: ["Apache-2.0", "MIT"]}


def test_licenses_behind_known_words_and_by_version():
    index = licenses.NoticeIndex(licenses.NOTICES)
    later = dict(licenses.NOTICES)["GPL-3.0-or-later"].replace("version 3", "version 2")
    texts = {
        "This software is licensed under the MIT License.": "MIT",
        "This work is licensed under CC BY 4.0.": "CC-BY-4.0",
        later: "GPL-2.0-or-later",
        "Copyright 2020. " + licenses.BSD_CONDITIONS + " This software is provided by the copyright holders as is.": "BSD-2-Clause",
        licenses.BSD_CONDITIONS + " 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.": "BSD-3-Clause",
    }
    assert {t: [m[0] for m in index.scan(t)] for t in texts} == {t: [name] for t, name in texts.items()}


def test_masking(spark):
    # made up for the test: an address, a card number that passes its check, and a key
    text = "Mail a.b@c.example.org or pay 4111 1111 1111 1111 now"
    docs = spark.createDataFrame([(0, text, None, None), (1, "plain", None, None), (2, None, None, None)], SCHEMA)
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {0: "Mail <email> or pay <card> now", 1: "plain", 2: None}


def test_masking_keeps_columns_with_clashing_names(spark):
    # made up for the test: an address in a table whose columns are called like the operator's own
    rows = [(1, "to a@b.example.org", "x", 2, 3.5, True), (2, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _base string, _spans long, _ends double, _row boolean")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "to <email>", "x", 2, 3.5, True), rows[1]]


def test_toxicity_on_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = sum(r.toxic == 1 == r.predicted for r in scored)
    assert hits >= 0.8 * sum(r.toxic == 1 for r in scored)
    assert hits >= 0.85 * sum(r.predicted for r in scored)


def test_long_clean_documents_are_not_toxic(spark):
    """Texts joined from many clean documents are flagged no more often than single ones."""
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(numbered(docs), labels)
    clean = [r.text or "" for r in docs.join(labels.where("toxic = 0"), "doc_id").select("text").collect()]
    draw = random.Random(2)
    for n in (20, 100):
        joined = [" ".join(draw.choices(clean, k=n)) for _ in range(50)]
        assert not any(model.score(model.evidence(text)) >= toxicity.THRESHOLD for text in joined)



def test_quality_agrees_with_labels(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(docs).where("not base_failed").join(labels.withColumnRenamed("quality", "good"), "doc_id").collect()
    assert sum(r.kept == (r.good == 1) for r in judged) >= 0.97 * len(judged)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    results = [
        exact_dedup.exact_duplicates(docs),
        near_dedup.near_duplicates(docs),
        passage_dedup.remove_repeated_passages(docs),
        licenses.scan_licenses(docs),
        personal_data.personal_data_report(docs),
        toxicity.score_documents(docs, labels),
        quality.judge_quality(docs),
        word_bpe.encoding_digests(docs, f"{folder}/word_bpe_49k.json"),
        packing.packed_documents(docs, f"{folder}/byte_bpe_50k.json"),
    ]
    assert all(r.count() == 0 for r in results)


def test_pipeline_leaves_only_the_results_of_its_stages(spark, small_dir):
    folder = f"{shared_root(spark)}/ledgerlake".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    packed = corpus_pipeline.run(spark, small_dir)
    (left,) = set(os.listdir(folder)) - before
    assert sorted(os.listdir(f"{folder}/{left}")) == [f"{i}-{name}" for i, (name, _) in enumerate(corpus_pipeline.STAGES, 1)]
    assert packed.count() > 0
