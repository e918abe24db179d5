"""Collapsing logged snapshots against comparing every two conversations. All chats are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.chat import maximal_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _render(turns):
    return [f"<|{role or ''}|>\n{text or ''}<|end|>\n" for _, role, text in turns]


def _expected(chats):
    made = {c: _render(t) for c, t in chats.items()}
    out = {}
    for c, turns in made.items():
        longer = any(len(o) > len(turns) and o[: len(turns)] == turns for o in made.values())
        equal = [o for o in made if made[o] == turns]
        if not longer and c == min(equal):
            out[c] = len(turns), len(equal), "".join(turns)
    return out


def test_maximal_conversations(spark):
    rnd = random.Random(3)
    chats = {}
    for c in range(150):
        start = chats[rnd.choice(list(chats))] if chats and rnd.random() < 0.7 else []
        turns = start[: rnd.randint(0, len(start))]
        for _ in range(rnd.randint(0 if turns else 1, 3)):
            turns = [*turns, (len(turns), rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "yes", "no", "", None]))]
        chats[c] = turns
    rows = [(c, *t) for c, turns in chats.items() for t in turns]
    rows += rows[:40] + [(None, 0, "user", "lost")]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("n_turns", F.lit("other")).withColumn("rendered", F.lit(0))
    found = maximal_conversations(df).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in found} == _expected(chats)
    assert len(found) == len(_expected(chats))


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, "user", "a"), (1, 1, "user", "b"), (2, 5, "user", "long " * 200_000)]
    found = {r.conv_id: r for r in maximal_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].n_turns == 3 and len(found[2].text) > 1_000_000
    assert maximal_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
