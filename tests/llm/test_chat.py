"""Round trips of conversations; all turns are made up for the test."""

import hashlib
import random

import pytest

from wardflow.llm.chat import Template, chat_digests, format_chats, read_chats

PIECES = ["<", "|", "\\", "<|", "turn", "|>", "<|end|>", "<\\|end|>", "<|turn|>", "[INST]", "[\\\\INST]", "</s>", "é😀", " ", "\n", "$1", "end|>"]


def made_up(rng):
    text = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
    return [(c, t, rng.choice(["user", "assistant", "system", "to<|text|>ol", None]), rng.choice([text(), text(), None])) for c in range(80) for t in range(rng.randint(1, 6))]


def test_round_trip(spark):
    rows = made_up(random.Random(4))
    table = spark.createDataFrame([(*r, 0) for r in random.Random(1).sample(rows, len(rows))], "conv_id long, turn int, role string, text string, turns int")
    got = {r.conv_id: r for r in read_chats(format_chats(table)).collect()}
    digests = {r.conv_id: r for r in chat_digests(table).collect()}
    for c in range(80):
        turns = [(role or "", text or "") for k, _, role, text in rows if k == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert [tuple(t) for t in got[c].turns] == turns and got[c].learned == learned
        assert "".join(s.text for s in got[c].segments) == got[c].formatted
        assert got[c].formatted.count("<|turn|>") == got[c].formatted.count("<|end|>") == len(turns)
        assert "[INST]" not in got[c].formatted and "</s>" not in got[c].formatted
        assert digests[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (digests[c].loss_chars, digests[c].n_turns) == (len(learned), len(turns))


def test_turn_order(spark):
    cases = {"su": False, "sua": True, "ua": True, "uaua": True, "uu": False, "au": False, "uas": False, "s": False, "uaa": False}
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(i, t, names[r], "x") for i, roles in enumerate(cases) for t, r in enumerate(roles)]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: r.valid for r in got} == dict(enumerate(cases.values()))


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (1, None, "user", "x" * 300_000), (1, 0, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {(r.conv_id, r.n_turns, r.valid) for r in chat_digests(table).collect()} == {(None, 2, False), (1, 2, True)}
    assert chat_digests(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        Template(end="<<|turn|>")
