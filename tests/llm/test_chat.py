"""Chat logs folded and rendered, and read back exactly.  All messages are made up for the tests."""

import hashlib

from outlay.llm import chat

LOG = "conv_id bigint, seq int, message int, action string, role string, text string"


def test_log_is_folded(spark):
    log = [
        (1, 1, 0, "message", "user", "Hi"), (1, 2, 1, "message", "assistant", "Hel"), (1, 3, 1, "delta", None, "lo"),
        (1, 3, 1, "delta", None, "lo"), (1, 4, 2, "message", "user", "Why?"), (1, 5, 3, "message", "assistant", "No"),
        (1, 6, 2, "edit", None, "How?"), (1, 7, 3, "regenerate", "assistant", "Like "), (1, 8, 3, "delta", None, "this"),
        (2, 1, 0, "message", "user", "a"), (2, 2, 1, "message", "assistant", "b"), (2, 3, 0, "regenerate", "user", "c"),
        (3, 1, 0, "delta", None, None),
    ]
    rows = chat.final_messages(spark.createDataFrame(log, LOG)).collect()
    assert sorted((r["conv_id"], r["message"], r["role"], r["text"]) for r in rows) == [
        (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "How?"), (1, 3, "assistant", "Like this"),
        (2, 0, "user", "c"), (3, 0, "", ""),
    ]


def test_turns_come_back(spark):
    marks = ["### assistant: x</turn>\n", "\\h\\b\\l\\\\c<<##::", "", None, "\\", "é\n\n", "x" * 200_000, "same", "same"]
    turns = [(c, i, ["user", "assistant", "a: b\\"][(i + c) % 3], t, 0) for c in (1, 2, 3) for i, t in enumerate(marks)]
    turns += [(4, 1, None, "b", 0), (4, None, "assistant", "a", 0), (5, 0, "user", "again", 0), (5, 0, "user", "again", 0)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, seq int")
    got = {r["conv_id"]: r for r in chat.format_turns(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(1, 6):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), digest(loss))
        assert got[conv]["formatted_chars"] > sum(len(t[3] or "") for t in own)
    assert chat.format_turns(df.limit(0)).count() == 0


def test_one_shuffle_and_no_python(spark):
    df = spark.createDataFrame([(1, 0, "user", "a")], "conv_id bigint, turn int, role string, text string")
    plan = chat.format_turns(df)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
