"""Target sampling, vector clustering and fingerprint components against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm import centroids, fingerprints, target_sampling

FOLDERS = ["sf0.001", "odd"]


def table(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))


def features(text: str) -> tuple[int, Counter]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def drawn(docs: list[tuple], target: list[str]) -> Counter:
    """What ``resample`` returns; rows of equal score and id have to be equal."""
    held = [(doc_id, *features(text or "")) for doc_id, text in docs]
    s, t = sum((f for *_, f in held), Counter()), sum((features(x or "")[1] for x in target), Counter())
    all_s, all_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in s}
    rows = []
    for doc_id, n_words, found in held:
        weight, score = sum(gain[b] * n for b, n in found.items()), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((n_words >= 20 and score is not None, doc_id, found.total(), weight, score))
    eligible = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1]))
    most = 5 * len(eligible) // 100
    ranked = [(*r[1:], i if i <= most else None) for i, r in enumerate(eligible, 1)]
    return Counter(ranked + [(*r[1:], None) for r in rows if not r[0]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_target_sampling_over_tables(spark, folder):
    docs, target = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    expected = drawn([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    found = Counter(map(tuple, target_sampling.resample(docs, target).collect()))
    assert found == expected
    assert any(r[-1] for r in found)


def test_target_sampling_of_odd_rows(spark):
    long = " ".join(f"word{i % 700}" for i in range(300_000))
    texts = [None, "", "...", "A b-C", "über Über ÜBER x", long, "ein Satz mit fünf Wörtern " * 6, "ein Satz mit fünf Wörtern " * 6, "\x00a\x00 b"]
    docs = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, "no id " * 30, "x", 1)] + [(100 + i, f"plain text number {i} " * 5, "x", 1) for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, row string, n_words long")
    target = spark.createDataFrame([("ein Satz mit fünf Wörtern",), (None,)], "text string")
    assert Counter(map(tuple, target_sampling.resample(frame, target).collect())) == drawn([d[:2] for d in docs], ["ein Satz mit fünf Wörtern", None])
    assert target_sampling.resample(frame.limit(0), target.limit(0)).collect() == []


def clustered(rows: list[tuple], clusters: int, rounds: int, seed: int, length: int) -> Counter:
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == length and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(256 * x) for x in vector]))
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = np.array([v for _, v in order[:clusters]], "i8")
    vectors = np.array([v for _, v in kept], "i8")

    def nearest():
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in set(cluster.tolist()):
            centres[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = nearest()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return Counter((i, c, d, int(distance[cluster == c].sum()), int(distance.sum()), digest[c]) for (i, _), c, d in zip(kept, cluster.tolist(), distance.tolist()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_clusters_over_tables(spark, folder):
    vectors = table(spark, folder, "embeddings")
    expected = clustered([(r.vec_id, r.embedding) for r in vectors.collect()], 40, 5, 2, 64)
    assert Counter(map(tuple, centroids.cluster_vectors(vectors).collect())) == expected


def test_clusters_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 3)] * 64) for i in range(50)]  # ties: most centroids are equal
    rows += [(60, None), (61, []), (62, [1.0] * 63), (63, [None] * 64), (64, [nan] * 64), (65, [inf] + [0.0] * 63), (66, [-inf] * 64), (None, [5.0] * 64), (7, [-0.001] * 64)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int")
    assert Counter(map(tuple, centroids.cluster_vectors(frame).collect())) == clustered(rows, 40, 5, 2, 64)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert [r.distance for r in centroids.cluster_vectors(few).collect()] == [0, 0, 0]
    assert centroids.cluster_vectors(frame.limit(0)).collect() == []


def test_nearest_centroid_equals_all_distances():
    random = np.random.default_rng(3)
    for k, d, spread in ((1, 1, 5), (7, 2, 4), (40, 3, 3), (40, 64, 300)):  # small spreads give ties
        centres, vectors = random.integers(-spread, spread, (k, d)), random.integers(-spread, spread, (3000, d))
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster, distance = centroids.CentroidLists(centres).nearest(vectors)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_fingerprint(text: str) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[tuple]) -> Counter:
    """``(doc_id, fingerprint, component_id)`` by comparing all pairs."""
    known = np.array(sorted({p for _, p in prints}), "u8")
    label = list(range(len(known)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, p in enumerate(known):
        for j in np.flatnonzero(np.bitwise_count(known[i:] ^ p) <= 3) + i:
            a, b = root(i), root(int(j))
            label[max(a, b)] = min(a, b)
    place = {int(p): root(i) for i, p in enumerate(known)}
    smallest: dict[int, int] = {}
    for doc_id, p in prints:
        if doc_id is not None:
            smallest[place[p]] = min(doc_id, smallest.get(place[p], doc_id))
    return Counter((doc_id, f"{p:016x}", smallest.get(place[p])) for doc_id, p in prints)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fingerprints_over_tables(spark, folder):
    docs = table(spark, folder, "documents")
    expected = components([(r.doc_id, plain_fingerprint(r.text or "")) for r in docs.collect()])
    assert Counter(map(tuple, fingerprints.fingerprint_components(docs).collect())) == expected


def test_fingerprints_of_odd_rows(spark):
    texts = [None, "", " \t\r\n", "One", "one two", "ONE\vtwo", "É é\x85É", "a b c d", "word " * 200_000, "a b c d"]
    docs = [(i, t, 1) for i, t in enumerate(texts, 5)] + [(None, "alone without an id", 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, print long")
    assert Counter(map(tuple, fingerprints.fingerprint_components(frame).collect())) == components([(d, plain_fingerprint(t or "")) for d, t, _ in docs])
    assert fingerprints.fingerprint_components(frame.limit(0)).collect() == []


def test_crowded_fingerprints_lose_no_link(spark, monkeypatch):
    """Thousands of fingerprints that share most keys, in chains of small changes."""
    monkeypatch.setattr(fingerprints, "BLOCK", 50)
    draw = random.Random(5)
    prints = [draw.getrandbits(64)]
    for _ in range(1500):  # changes within one part, so that many fingerprints share the other keys
        prints.append(prints[draw.randrange(len(prints))] ^ sum(1 << draw.randrange(13) for _ in range(3)) ^ (1 << draw.randrange(13, 64) if draw.random() < 0.3 else 0))
    distinct = sorted(set(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in distinct]
    links = fingerprints.print_links(spark.createDataFrame(signed, "print long").repartition(5)).collect()
    assert len(links) < 60 * len(distinct)
    label = {p: p for (p,) in signed}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in links:
        label[max(root(a), root(b))] = min(root(a), root(b))
    found, expected = defaultdict(set), defaultdict(set)
    for (number,), p in zip(signed, distinct):
        found[root(number)].add(p)
    for _, p, name in components(list(enumerate(distinct))):
        expected[name].add(int(p, 16))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
