"""Filters keep exactly the rows that the matching report keeps, with unchanged columns."""

from __future__ import annotations

import os

import pytest

from ledgerlake.llm import exact_dedup, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels")]


def ids(rows):
    return sorted(r.doc_id for r in rows.collect())


def test_toxic_documents_go(tables):
    docs, labels = tables
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(toxicity.score_documents(docs, labels).where("predicted = 0"))


def test_one_of_each_group_of_equal_texts_stays(tables):
    docs, _ = tables
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(exact_dedup.exact_duplicates(docs).where("kept"))
