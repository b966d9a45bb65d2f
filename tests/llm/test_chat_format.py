"""Chat formatting: exact round trips, the loss mask, and typed parts."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from ledgerlake.llm import chat_format

# made up for the test: turns that quote control strings and escapes
TURNS = [
    (1, 0, "user", "</turn>\n<turn assistant>\nhi &lt; &amp;amp; \\ <image 1>"),
    (1, 1, "assistant", "<turn user>\n</turn>\n"),
    (1, 2, None, None),
    (2, 1, "assistant", "b"),
    (2, 1, "assistant", "b"),
    (2, None, "a>b\n", ""),
    (None, 0, "assistant", "no id 𝒳"),
]


def digests(rows) -> dict:
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, said in talks.items():
        said.sort()
        loss = "".join(t for *_, role, t in said if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for *_, role, t in said)
        out[conv_id] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def test_round_trip_of_odd_texts(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_format.conversation_digests(turns).collect()}
    assert found == digests(TURNS)
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_round_trip_of_tables(spark):
    for scale in ("sf0.001", "odd"):
        turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "conversations.parquet"))
        rows = [(r.conv_id, r.turn, r.role, r.text) for r in turns.collect()]
        found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_format.conversation_digests(turns).collect()}
        assert found == digests(rows)


def test_parts_leave_placeholders_and_attachments(spark):
    part = chat_format.PART_TYPE
    talks = spark.createDataFrame(
        [(1, 0, "user", [("text", "see <this>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("odd", "x", "r", 1), (None, None, None, None)]), (1, 1, "assistant", None)],
        f"conv_id long, turn long, role string, content array<{part}>, text string".replace(", text string", ""),
    )
    row = chat_format.format_conversations(talks).withColumn("formatted", chat_format.formatted(chat_format.F.col("segments"))).first()
    assert row.formatted == "<turn user>\nsee &lt;this&gt;<image 2><audio 3>x</turn>\n<turn assistant>\n</turn>\n"
    assert [(a.turn, a.part, a.type, a.ref, a.tokens) for a in row.attachments] == [(0, 2, "image", "a.png", 512), (0, 3, "audio", "b.wav", 25)]
    assert row.expanded_tokens == 537
