"""Each text operator over a small and an odd table, against plain Python versions of the same results."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import exact_dedup, packing, personal_data, quality, word_bpe

BLANKS = re.compile("[ \t-\r]")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request, spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param, "documents.parquet")
    table = spark.read.parquet(path)
    return table, [(r.doc_id, r.text or "") for r in table.select("doc_id", "text").collect()]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(documents):
    table, rows = documents
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[BLANKS.sub("", text)].append((-len(text), doc_id))
    expected = Counter(
        (doc_id, min(groups[flat])[1], len(groups[flat]), sha(flat)) for doc_id, text in rows for flat in [BLANKS.sub("", text)]
    )
    found = exact_dedup.exact_duplicates(table).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text) if "@" in text else ():
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_personal_data(documents):
    table, rows = documents
    names = ["email", "ip", "card", "phone"]
    expected = Counter()
    for doc_id, text in rows:
        spans = base_spans(text)
        counts = tuple(sum(k == i for _, k, _ in spans) for i in range(4))
        expected[doc_id, *counts, sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans))] += 1
    found = personal_data.personal_data_report(table).collect()
    assert Counter((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found) == expected
    assert any(r.spans for r in found)


def test_encoding_equals_the_library(documents):
    from tokenizers import Tokenizer

    table, rows = documents
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text, add_special_tokens=False).ids
        expected[doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, word_bpe.encoding_digests(table, path).collect())) == expected


def test_packing(documents):
    from tokenizers import Tokenizer

    table, rows = documents
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected, total = Counter(), 0
    for doc_id, text in rows:
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        total += len(ids)
        ends = range(len(ids), 0, -1024)
        for piece, end in enumerate(sorted(ends)):
            start = max(0, end - 1024)
            expected[doc_id, piece, start, end - start, zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))] += 1
    found = packing.packed_documents(table, path).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * total / 1024 + 1


def test_quality_statistics(documents):
    table, rows = documents
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        seen, again = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated), failed] += 1
    found = quality.judge_quality(table).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == expected
    assert not any(r.kept and r.base_failed for r in found)
    assert any(r.kept for r in found)
