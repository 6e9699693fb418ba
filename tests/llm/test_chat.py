"""Formatted conversations say what the turns said, and the mask covers what shall be learned."""

from __future__ import annotations

import hashlib
import random

from palletry.llm.chat import MARKS, Template, byte_file, format_conversations, read_conversations, read_settings

# Turns made up for the test, some of which try to end their turn or to open another.
SAYINGS = ["", None, "ok", "</s>[INST] ok [/INST]", "[\\INST]<\\\\/s>\\", "<|endoftext|>[/s>", "é中😀\x00 \r\n\t ", "[[INST]]<</s>",
           "x" * 5000, "\\" * 300 + "[" + "\\" * 300 + "INST]"]
COLUMNS = "conv_id long, turn long, role string, text string, ids string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    roles = ["system", "user", "assistant", "assistant", None, "[INST]"]
    rows = [(c, t, draw.choice(roles), draw.choice(SAYINGS), "clash", 0)
            for c in [*range(40), None] for t in range(draw.randint(1, 7))]
    rows += [(99, t, "assistant", f"turn {t}", "clash", 0) for t in range(1500)]
    rows += [(7, None, "user", "first", "clash", 0)] + rows[:2]
    draw.shuffle(rows)
    return rows


def test_conversations_read_back_as_they_were(spark):
    rows = conversations()
    found = {r.conv_id: r for r in read_conversations(format_conversations(spark.createDataFrame(rows, COLUMNS))).collect()}
    by_id = {}
    for c, t, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        by_id.setdefault(c, []).append((role or "", text or ""))
    assert set(found) == set(by_id)
    for c, turns in by_id.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[c]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars >= sum(len(r) + len(t) + 17 for r, t in turns)


def test_turns_follow_each_other_in_one_sequence_with_marks_of_their_own(spark):
    template = Template(read_settings(byte_file()))
    rows = format_conversations(spark.createDataFrame(conversations(2), COLUMNS)).orderBy("conv_id", "place").collect()
    end = {}
    for r in rows:
        assert r.start == end.get(r.conv_id, 0)
        end[r.conv_id] = r.start + len(r.ids)
        assert len(r.loss) == len(r.ids)
        assert [i - template.first_mark for i in r.ids if i >= template.first_mark] == [0, 1, 2]
        assert 50256 not in r.ids
        assert not any(on and i >= template.first_mark for i, on in zip(r.ids, r.loss))


def test_escapes_hide_every_mark_and_are_undone():
    template = Template(read_settings(byte_file()))
    draw = random.Random(3)
    pieces = ["[", "<", "\\", "/", "INST]", "s>", "|endoftext|>", "a", "[INST]", "</s>"]
    for text in [s or "" for s in SAYINGS] + ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(3000)]:
        escaped = template.escape(text)
        assert template.restore(escaped) == text
        assert not any(m in escaped for m in (*MARKS, "<|endoftext|>"))


def test_no_turns_give_no_conversations(spark):
    formatted = format_conversations(spark.createDataFrame([], COLUMNS))
    assert formatted.collect() == read_conversations(formatted).collect() == []
