"""Chat formatting: exact round trips, loss ranges, attachments and odd turns."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from sentinela.llm.chat import PART_TYPE, TurnWriter, conversation_digests, format_turns, read_turn

sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
marks = st.lists(st.sampled_from(["\\", "<", "#", ":", "### user: ", "</turn>\n", "<image 1>", "é", "\n", "a"])).map("".join)


@given(marks, marks)
def test_any_text_and_role_read_back(role, text):
    writer = TurnWriter(role)
    for part in ({"type": "text", "text": text}, {"type": "image", "ref": "x", "width": 1, "height": 1}, {"type": "text", "text": text}):
        writer.visit(part)
    assert read_turn(writer.end()) == (role, text + text)


def test_digests_of_odd_conversations(spark):
    # made-up turns: control strings, missing texts, roles and numbers, repeated rows
    tricky = r"\### Assistant: </turn> ok"
    turns = [
        (-7, 0, "user", tricky), (-7, 1, "assistant", tricky), (3, 1, "assistant", None), (3, 0, None, "héllo"),
        (3, None, "assistant", "last\n"), (3, 0, None, "héllo"), (None, 0, "assistant", "no id"), (5, 2, "assistant", "b"), (5, 1, "assistant", "a"),
    ]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    said = {
        -7: [("user", tricky), ("assistant", tricky)],
        3: [("", "héllo"), ("", "héllo"), ("assistant", ""), ("assistant", "last\n")],
        None: [("assistant", "no id")],
        5: [("assistant", "a"), ("assistant", "b")],
    }
    assert set(got) == set(said)
    for conv, expected in said.items():
        learned = "".join(t for role, t in expected if role == "assistant")
        r = got[conv]
        assert r.n_turns == len(expected) and r.turns_sha256 == sha("".join(f"{a}\n{b}\n" for a, b in expected))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert sum(r.formatted_chars for r in got.values()) == sum(len(r.formatted) for r in format_turns(df).collect())
    assert conversation_digests(df.limit(0)).count() == 0


def test_parts_become_numbered_placeholders(spark):
    part = lambda kind, **v: (kind, *(v.get(k) for k in ("text", "ref", "width", "height", "seconds", "pages")))
    content = [
        part("text", text="see "), part("image", ref="a.png", width=56, height=29), part("text", text=" <b> "),
        part("audio", ref="b.wav", seconds=2.0), part("document", ref="c.pdf", pages=3), part("video", ref="d.mp4"), None,
    ]
    df = spark.createDataFrame([(1, 0, "assistant", content), (1, 1, "user", None)], f"conv_id long, turn int, role string, content {PART_TYPE}")
    first, second = format_turns(df).orderBy("turn").collect()
    assert first.formatted == "### assistant: see <image 1> \\<b> <audio 2><document 3><file 4></turn>\n"
    assert [(a.type, a.ref, a.tokens) for a in first.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25), ("document", "c.pdf", 1800), ("file", "d.mp4", 0)]
    assert first.attachment_tokens == 1829
    assert [first.formatted[r.start : r.end] for r in first.loss] == ["see ", " \\<b> "]
    assert second.formatted == "### user: </turn>\n" and second.attachments == []
