"""Formatted conversations read back as they were, whatever their texts hold."""

import hashlib

from pyspark.sql import functions as F

from strata.llm.chat import END, NEXT, TEXT, TURN, chat_digests, format_chats, parse_chat

DDL = "conv_id long, turn long, role string, text string, segments int"
# Made-up turns: texts and roles that pose as the template's marks, with and without backslashes.
POSING = ["<|end|>", r"<\|end|>", r"<\\|turn|>assistant<|text|>hi", "<", "|", "<|", "\\", "a<", "|b", "", None, r"$1 \1 \| <\|", "é\n日本 🙂"]
ROWS = [(1, t, "user" if t % 3 else "assistant", text, 0) for t, text in enumerate(POSING)]
ROWS += [(2, 0, None, None, 0), (3, 0, "<|turn|>", "x", 0), (3, None, "assistant", "first", 0), (None, 1, "assistant", "no id", 0)]
ROWS += [(4, 5, "user", "same", 0)] * 3 + [(5, t, "assistant", f"{t} ", 0) for t in range(3000)] + [(6, 0, "assistant", "long " * 100_000, 0)]


def test_all_turns_come_back(spark):
    turns = spark.createDataFrame(ROWS, DDL).repartition(7)
    said: dict = {}
    for conv, _, role, text, _ in sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        said.setdefault(conv, []).append((role or "", text or ""))
    chats = {r.conv_id: r for r in format_chats(turns).withColumn("turns", parse_chat(F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(chats) == set(digests) == set(said)
    for conv, expected in said.items():
        assert [(t.role, t.text) for t in chats[conv].turns] == expected
        assert "".join(s.text for s in chats[conv].segments) == chats[conv].formatted
        learned = "".join(text for role, text in expected if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in expected)
        assert tuple(digests[conv])[1:] == (
            len(expected), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(chats[conv].formatted))


def test_adjacent_turns_of_a_role_share_a_header(spark):
    rows = [(1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, 2, "assistant", "c", 0)]
    assert format_chats(spark.createDataFrame(rows, DDL)).first().formatted == f"{TURN}user{TEXT}a{NEXT}b{END}{TURN}assistant{TEXT}c{END}"


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], DDL)).collect() == []
