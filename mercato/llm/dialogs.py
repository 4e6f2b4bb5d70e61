"""Repair the turns of conversations so that user and assistant alternate.

A whole conversation may start with one system turn; then come pairs of a user's and an
assistant's turn. Turns are kept, deleted or given the other role, and missing ones inserted.
Blank turns and copies of earlier ones must go, and keeping a turn that breaks off costs extra.

The cheapest repair is found by depth-first branch and bound over the turns, with an explicit
stack. A lower bound on what the remaining turns cost after each role, the best repair so far, and
a table for each node of the best way to reach it cut off everything that can't win. Of equally cheap
repairs, the one whose audit comes first wins, so results never depend on the order of work.

Long conversations are searched in stretches of neighbouring turns, in parallel: the repair of a
stretch only depends on the role before it and after it. The best ways through all stretches of
a conversation are then joined, which needs a few numbers and letters for each turn, no texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import written

#: What each edit costs: keep, give another role, delete, insert; and what a kept broken-off turn adds.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
#: Turns searched together at most; a power of two.
STRETCH = 256

# The last role so far, which says what may follow: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: What completes a conversation that ends after each role.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=None)
def _choices(turn: str, role: int) -> list[tuple[str, int, int, int]]:
    """What may be done where ``turn`` follows ``role``, by letter: the edit, its cost, how many turns it
    uses up, and the last role after it."""
    out = [("D", DELETE, 1, role)]
    extra = BROKEN if turn.isupper() else 0
    for initial, then in _NEXT[role].items():
        if initial != "s":
            out.append(("I", INSERT, 0, then))
        if turn != "x" and initial == turn.lower():
            out.append(("K", KEEP + extra, 1, then))
        elif turn != "x" and initial != "s":
            out.append(("R", REROLE + extra, 1, then))
    return sorted(out)


def _least_costs(turns: str, after: int) -> list[list[float]]:
    """For each place in ``turns`` and each role before it, what the rest costs at least."""
    least = [[0 if role == after else math.inf for role in range(4)]]
    for turn in reversed(turns):
        now = [math.inf] * 4
        for _ in range(3):  # two inserted turns in a row lead back to the same role
            now = [min(cost + (least[-1] if used else now)[then] for _, cost, used, then in _choices(turn, role)) for role in range(4)]
        least.append(now)
    return least[::-1]


@lru_cache(maxsize=1 << 16)
def cheapest_repair(turns: str, before: int, after: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest repair of ``turns`` between two roles, None if there is none.

    Each turn is a letter: ``x`` must go, else its role's initial, as a capital if it breaks off.
    The audit has a letter for each edit in order: D(elete), I(nsert), K(eep) or R(erole)."""
    least = _least_costs(turns, after)
    best: tuple[float, str] = (math.inf, "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, audit, at, role = stack.pop()
        bound = cost + least[at][role]
        if bound == math.inf or bound > best[0] or (bound == best[0] and audit > best[1]):
            continue
        if (at, role) in reached and reached[at, role] <= (cost, audit):
            continue
        reached[at, role] = cost, audit
        if at == len(turns):
            best = min(best, (cost, audit))
            continue
        steps = [(cost + more, audit + edit, at + used, then) for edit, more, used, then in _choices(turns[at], role)]
        # The last one is tried first: the one with the lowest bound, then the first by letter.
        stack += sorted(steps, key=lambda s: (s[0] + least[s[2]][s[3]], s[1]), reverse=True)
    return None if best[0] == math.inf else best


def join_stretches(stretches: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair of a whole conversation, and for each stretch the role before it and
    its audit. Going back from the end, the cost to finish from each role is known; then the way is
    followed from the start."""
    finish = {role: INSERT * len(added) for role, added in CLOSING.items()}
    later = [finish]
    for ways in reversed(stretches):
        now: dict[int, int] = {}
        for (before, after), (cost, _) in ways.items():
            if after in later[-1]:
                now[before] = min(now.get(before, cost + later[-1][after]), cost + later[-1][after])
        later.append(now)
    later.reverse()
    role, way = START, []
    for ways, then in zip(stretches, later[1:]):
        _, audit, after = min((cost + then[b], audit, b) for (a, b), (cost, audit) in ways.items() if a == role and b in then)
        way.append((role, audit))
        role = after
    if way:
        way[-1] = way[-1][0], way[-1][1] + CLOSING[role]
    return later[0][START], way


def _edits(turns: str, role: int, audit: str) -> list[dict]:
    """The edits of a stretch: the turn that each belongs to, its letter and, if it sets one, its role."""
    out, at = [], 0
    for edit in audit:
        given = None
        if edit in "IR":
            role = ASSISTANT if role == USER else USER
            given = _ROLES[role]
        elif edit == "K":
            role = _NEXT[role][turns[at].lower()]
        out.append({"at": at, "edit": edit, "role": given})
        at += edit != "I"
    return out


_WAYS = "array<struct<before:int,after:int,cost:long,audit:string>>"


def _search(stretch: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns, first in zip(batch.column("turns").to_pylist(), batch.column("place").to_pylist()):
                # Only a stretch that starts where stretches are cut may have turns of its conversation before it.
                starts = (START,) if first % stretch else (START, SYSTEM, USER, ASSISTANT)
                ways = ((a, b, cheapest_repair(turns, a, b)) for a in starts for b in range(4))
                found.append([{"before": a, "after": b, "cost": way[0], "audit": way[1]} for a, b, way in ways if way])
            yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(found, kind)], ["place", "ways"])

    return run


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))
    for batch in batches:
        rows, places, edits, costs = [], [], [], []
        for row, stretches in enumerate(batch.column("stretches").to_pylist()):
            cost, way = join_stretches([{(w["before"], w["after"]): (w["cost"], w["audit"]) for w in s["ways"]} for s in stretches])
            for s, (role, audit) in zip(stretches, way):
                rows.append(row)
                places.append(s["place"])
                edits.append(_edits(s["turns"], role, audit))
                costs.append(cost)
        yield pa.RecordBatch.from_arrays([batch.column("first").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                                          pa.array(costs, pa.int64()), pa.array(edits, kind)], ["first", "place", "cost", "edits"])


class RepairedConversations:
    """What :func:`repair_conversations` returns: two tables.

    ``conversations`` has a row for each conversation: its id, ``gaps`` (numbers missing between its
    first and last turn), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbours whose roles
    may not follow each other), ``cost`` and ``audit``.

    ``turns`` has its repaired turns: the conversation's id, ``conversation`` (a number that is unique
    even where ids are missing), ``place`` and ``part``, which put them in order, ``edit``, ``role`` and ``text``."""

    def __init__(self, conversations: DataFrame, turns: DataFrame):
        self.conversations, self.turns = conversations, turns


def repair_conversations(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", stretch: int = STRETCH) -> RepairedConversations:
    """Repair each conversation at the lowest cost.

    Turns are taken by number, nulls first; equal numbers are put in an order that depends on
    their role and text alone. A missing role or text counts as one space. A turn's first fault
    counts: it is blank, has the role and text of an earlier one, or doesn't end in ``.``, ``!`` or
    ``?``. Rows without an id form one conversation. Repeated rows are duplicates. An empty table
    gives two empty ones. Other columns are left out."""
    filled = rows.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                         F.coalesce(text, F.lit(" ")).alias("text"))
    own_key = F.md5(F.concat_ws("\x00", F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit("")), "role", "text").cast("binary"))
    keyed = filled.withColumn("key", own_key)
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    order = [F.col("id"), F.col("turn").asc_nulls_first(), F.col("key")]
    sorted_turns = keyed.select("id", "turn", "key", F.left("role", F.lit(1)).alias("initial"), last.alias("last")) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "turns")

    earlier = placed.groupBy("key").agg(F.min("place").alias("copied"), F.count("*").alias("n")).where("n > 1").select("key", "copied")
    fault = F.when(F.col("last") == "", "b").when(F.col("place") > F.col("copied"), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("b", "d"), "x").when(F.col("fault") == "t", F.upper(known)).otherwise(known)
    judged = placed.join(earlier, "key", "left").withColumn("fault", fault)
    items = F.array_sort(F.collect_list(F.struct("place", "turn", "key", known.alias("initial"), "fault", letter.alias("letter"))))
    stretches = judged.groupBy("id", F.floor(F.col("place") / stretch).alias("block")).agg(items.alias("items"))
    stretches = written(stretches.select("id", F.get("items", F.lit(0)).place.alias("place"), "items",
                                         F.array_join("items.letter", "").alias("turns")), "stretches")

    ways = stretches.select("place", "turns").mapInArrow(_search(stretch), f"place long, ways {_WAYS}").withColumnRenamed("place", "of")
    numbers = F.col("items.turn")
    summary = F.struct(
        "place", "turns", "ways", F.array_join("items.initial", "").alias("initials"), F.array_join("items.fault", "").alias("faults"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"),
        F.size(F.array_distinct(F.filter(numbers, lambda n: n.isNotNull()))).alias("numbers"))
    joined = written(stretches.join(ways, F.col("place") == F.col("of")).groupBy("id").agg(
        F.array_sort(F.collect_list(summary)).alias("stretches")).withColumn("first", F.get("stretches", F.lit(0)).place), "conversations")
    way = written(joined.select("first", "stretches").mapInArrow(
        _join, "first long, place long, cost long, edits array<struct<at:int,edit:string,role:string>>"), "edits")

    # Stretches that meet at the same turn number count it twice.
    shared = F.aggregate(F.sequence(F.lit(1), F.size("stretches")), F.lit(0), lambda n, i: n + F.coalesce(
        (F.get("stretches", i).low == F.get("stretches", i - 1).high).cast("int"), F.lit(0)))
    numbered = F.aggregate("stretches", F.lit(0), lambda n, s: n + s.numbers) - shared
    initials, faults = F.array_join("stretches.initials", ""), F.array_join("stretches.faults", "")
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    audits = way.groupBy("first").agg(F.max("cost").alias("cost"), F.array_sort(F.collect_list(F.struct(
        "place", F.array_join("edits.edit", "").alias("audit")))).alias("audits"))
    conversations = joined.join(audits, "first").select(
        F.col("id").alias(id),
        F.coalesce(F.array_max("stretches.high") - F.array_min("stretches.low") + 1 - numbered, F.lit(0)).cast("long").alias("gaps"),
        *[F.regexp_count(faults, F.lit(f)).cast("long").alias(name) for f, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        (F.length(initials) - 1 - legal).cast("long").alias("illegal"), "cost", F.array_join("audits.audit", "").alias("audit"))

    edits = way.select("first", F.col("place").alias("of"), F.posexplode("edits").alias("part", "e"))
    kept = edits.where("e.edit != 'D'").join(stretches.select("place", "items", "id"), F.col("of") == F.col("place")).select(
        "id", "first", F.get("items", F.col("e.at")).key.alias("key"), "of", "part", "e.edit", F.col("e.role").alias("given"))
    kept = written(kept, "kept")
    texts = keyed.groupBy("key").agg(F.min(F.struct("role", "text")).alias("said"))
    own = kept.where("edit != 'I'").join(texts, "key").select(
        "id", "first", "of", "part", "edit", F.coalesce("given", "said.role").alias("role"), "said.text")
    added = kept.where("edit = 'I'").select("id", "first", "of", "part", "edit", F.col("given").alias("role"), F.lit("").alias("text"))
    turns = own.union(added).toDF(id, "conversation", "place", "part", "edit", "role", "text")
    return RepairedConversations(conversations, turns)


def conversation_digests(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """``id`` and ``sha256`` of each conversation's repaired turns, as lines of ``role:text``.

    A digest needs its text in order, so a conversation is read by one task, but turn by turn: it
    never has to fit into memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key, digest = None, None, None
        for batch in batches:
            done: list[tuple] = []
            for number, name, role, text in zip(*[batch.column(c).to_pylist() for c in ("conversation", id, "role", "text")]):
                if number != current:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    current, key, digest = number, name, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            kind = batch.schema.field(id).type
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [id, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], [id, "sha256"])

    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "place", "part")
    return ordered.select(id, "conversation", "role", "text").mapInArrow(run, f"`{id}` {turns.schema[id].dataType.simpleString()}, sha256 string")
