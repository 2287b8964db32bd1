"""Conversation repair against a plain search over all edit lists; all turns are made up for the test."""

import random
from functools import lru_cache

from panewise.llm import dialogues
from panewise.llm.dialogues import align, repair_conversations

NONE = (10 ** 9, "")


def plain(turns):
    """Least cost and first edit list, by trying every edit at every turn."""
    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        add = lambda cost, edit, rest: options.append((cost + rest[0], edit + rest[1]))
        letter = "a" if last == "u" else "u"
        if inserted < 3:
            add(2, "I", best(i, letter, inserted + 1))
        if i < len(turns):
            add(3, "D", best(i + 1, last, 0))
            turn, cut = turns[i].lower(), turns[i].isupper()
            if turn == letter or turn == "s" and not last:
                add(cut, "K", best(i + 1, turn, 0))
            if turn != "-":
                add(2 + cut, "R", best(i + 1, letter, 0))
        return min(options, default=NONE)
    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first(monkeypatch):
    rng = random.Random(5)
    for block in (100, 3, 1):
        monkeypatch.setattr(dialogues, "BLOCK", block)
        dialogues.align_block.cache_clear()
        dialogues.suffix_costs.cache_clear()
        for _ in range(1500):
            turns = "".join(rng.choices("suaxSUAX-", [2, 5, 5, 1, 1, 2, 2, 1, 3], k=rng.randrange(11)))
            assert align(turns) == plain(turns), turns
    dialogues.align_block.cache_clear()


def test_faults_and_repair(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"), (1, None, "system", "Rules."),
            (2, 0, None, None), (3, 0, "user", None), (3, 0, None, "x!"), (None, 0, "user", "lost"),
            (4, 7, "user", "Q?"), (4, 8, "assistant", "A.")]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, repaired string, cost int")
    got = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in repair_conversations(turns).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", [("system", "Rules."), ("user", "Hi."), ("assistant", "Well")]),
        2: (0, 0, 0, 0, 0, 0, "", []),
        3: (0, 1, 0, 0, 1, 6, "DD", []),
        4: (0, 0, 0, 0, 0, 0, "KK", [("user", "Q?"), ("assistant", "A.")]),
    }
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_keeps_its_turns(spark):
    turns = spark.range(3000).selectExpr("7 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                         "concat(id, '.') text").where("turn != 1501")
    row = repair_conversations(turns).first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 2)
    assert row["audit"] == "K" * 1501 + "I" + "K" * 1498 and len(row["repaired"]) == 3000
