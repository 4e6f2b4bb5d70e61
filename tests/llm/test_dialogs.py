"""Conversation repair against exhaustive search. All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

from mercato.llm.dialogs import START, cheapest_repair, conversation_digests, join_stretches, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, key string, cost int"
LEGAL = re.compile("(s?(ua)+)?")


def every_repair(turns):
    """All audits with their cost and the roles they give, with up to two turns inserted at the end and one elsewhere."""
    kept = {t: [("D", 2, "")] + ([] if t == "x" else [(e, c + 5 * t.isupper(), r) for e, c, r in
                                                        (("K", 0, t.lower()), ("R", 1, "u"), ("R", 1, "a"))]) for t in turns}
    inserted = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a")]
    steps = [s for t in turns for s in (inserted, kept[t])] + [inserted, inserted]
    for way in itertools.product(*steps):
        edits, costs, roles = zip(*way)
        if LEGAL.fullmatch("".join(roles)):
            yield sum(costs), "".join(edits)


def test_repairs_are_the_cheapest_and_first():
    random.seed(3)
    for turns in ["", "u", "s", "su", "uu", "aa", "xsx", "UA", "sua", "osa"] + ["".join(random.choices("suaoxSUAO", k=4)) for _ in range(40)]:
        _, way = join_stretches([{(START, after): found for after in range(4) if (found := cheapest_repair(turns, START, after))}])
        cost, _ = join_stretches([{(START, after): found for after in range(4) if (found := cheapest_repair(turns, START, after))}])
        assert (cost, way[0][1]) == min(every_repair(turns)), turns


def repaired(spark, rows, **options):
    result = repair_conversations(spark.createDataFrame(rows, TURNS), **options)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(result.turns).collect()}
    return {r.conv_id: (r, digests.get(r.conv_id)) for r in result.conversations.collect()}, result


def test_long_conversations_are_repaired_alike_in_short_stretches(spark):
    random.seed(5)
    rows = [(c, t // (2 if c == 1 else 1), random.choice(["user", "assistant", "user", "assistant", "system", "tool"]), random.choice(["Yes.", "cut of", f"{t}!", " "]), "", 0)
            for c, n in [(0, 3), (1, 300), (2, 41), (3, 1)] for t in range(n) if t % 11]
    rows.append((3, 9, "user", "One.", "", 0))
    whole, _ = repaired(spark, rows)
    cut, _ = repaired(spark, rows, stretch=4)
    assert whole == cut and len(whole) == 4
    assert len(whole[1][0].audit) >= 272


def test_faults_edits_and_texts(spark):
    rows = [(1, 0, "system", "Be kind.", "", 0), (1, 1, "user", "Hello?", "", 0), (1, 2, "user", "Hi!", "", 0), (1, 5, "user", "Hello?", "", 0),
            (1, 6, "user", "\t ", "", 0), (1, 7, "user", "cut", "", 0)]
    found, result = repaired(spark, rows)
    row, digest = found[1]
    assert row.asDict() == {"conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 4, "cost": 7, "audit": "KKRDDD"}
    lines = "system:Be kind.\nuser:Hello?\nassistant:Hi!"
    assert digest == hashlib.sha256(lines.encode()).hexdigest()
    turns = result.turns.orderBy("place", "part").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [("K", "system", "Be kind."), ("K", "user", "Hello?"), ("R", "assistant", "Hi!")]


def test_missing_values_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, None, None, None), (None, 1, "user", "a.", "", 0), (None, 1, "user", "a.", "", 0), (2, None, "user", "Q?", "", 0),
            (2, None, "assistant", "A " * 50_000 + ".", "", 0), (3, None, None, "x.", "", 0)]
    found, _ = repaired(spark, rows)
    assert (found[None][0].blank, found[None][0].duplicate, found[None][0].audit) == (1, 1, "DDD")
    assert found[2][0].gaps == 0 and len(found[2][0].audit) == 2
    assert found[3][0].audit == "D" and found[3][1] is None
    assert repaired(spark, [])[0] == {}
