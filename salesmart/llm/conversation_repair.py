"""Repair of damaged conversations: the cheapest edits that make the turns alternate again.

The edits of a conversation are found by divide and conquer.  Costs run forwards from its
start and backwards from its end, each as one value per state of the turn order, and meet in
the middle.  The cheapest state there splits the conversation into two smaller problems, so
that no table of all turns and states is ever held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what the repaired conversation ends with so far
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

#: A turn as one letter: its role's initial (x for any other), upper case if its text is cut
#: off, a digit if the turn must go.
WHOLE, CUT, GONE = "suax", "SUAX", "1234"

#: For each state before a step the cost of ending in each state, and what ranks equally
#: cheap ways: the edits themselves, or their place among the four.
Step = Sequence[Sequence[tuple[int, object]]]


def _edits(letter: str) -> Step:
    """The cheapest edits of one turn between any two states, insertions before it included."""
    role = WHOLE[(WHOLE + CUT + GONE).index(letter) % 4]
    extra = TRUNCATED if letter in CUT else 0
    table = []
    for before in STATES:
        ways = {after: (NEVER, "") for after in STATES}
        state, cost = before, 0
        for inserted in ("", "I", "II"):
            options = [(state, DELETE, "D")]
            if letter not in GONE:
                options += [(FOLLOWS[r][state], REROLE + extra, "R") for r in "ua" if state in FOLLOWS[r]]
                options += [(FOLLOWS[role][state], KEEP + extra, "K")] if state in FOLLOWS.get(role, ()) else []
            for after, price, edit in options:
                ways[after] = min(ways[after], (cost + price, inserted + edit))
            state, cost = INSERTED[state], cost + INSERT
        table.append([ways[after] for after in STATES])
    return table


EDITS = {letter: _edits(letter) for letter in WHOLE + CUT + GONE}


def forwards(steps: Sequence[Step], enter: int) -> list[tuple[int, int]]:
    """Cost of reaching each state from ``enter``, and the rank of its edits in ASCII order.

    The edits that lead to two states differ before either ends, because each step ends with
    its own turn.  So the order of two ways never changes later, and ranks can stand for them.
    """
    reached = [(0 if s == enter else NEVER, 0) for s in STATES]
    for step in steps:
        ways = [min((min(reached[s][0] + step[s][t][0], NEVER), reached[s][1], step[s][t][1]) for s in STATES if reached[s][0] < NEVER) for t in STATES]
        order = sorted((w[1:], t) for t, w in enumerate(ways) if w[0] < NEVER)
        rank = {t: i for i, (_, t) in enumerate(order)}
        reached = [(w[0], rank.get(t, 0)) for t, w in enumerate(ways)]
    return reached


def backwards(steps: Sequence[Step], leave: int) -> list[int]:
    """Cost of getting from each state to ``leave``."""
    left = [0 if s == leave else NEVER for s in STATES]
    for step in reversed(steps):
        left = [min(NEVER, *(step[s][t][0] + left[t] for t in STATES)) for s in STATES]
    return left


def crossings(steps: Sequence[Step], enter: int, leave: int) -> list[int]:
    """The state after each step on the cheapest way from ``enter`` to ``leave``, ties by ASCII order of the edits."""
    if len(steps) < 2:
        return [leave] * len(steps)
    half = len(steps) // 2
    ahead, behind = forwards(steps[:half], enter), backwards(steps[half:], leave)
    middle = min(STATES, key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return crossings(steps[:half], enter, middle) + crossings(steps[half:], middle, leave)


def last_state(steps: Sequence[Step]) -> tuple[int, int]:
    """The state after the last turn on the cheapest way, and its cost with what must be inserted after that turn."""
    reached = forwards(steps, START)
    cost = [reached[s][0] + INSERT * len(ENDING[s]) for s in STATES]
    best = min(STATES, key=lambda s: (cost[s], reached[s][1]))
    return best, cost[best]


@lru_cache(1 << 12)
def _short_table(letters: str) -> list[list[tuple[int, int]]]:
    return [forwards([EDITS[x] for x in letters], s) for s in STATES]


def _table(letters: str) -> list[list[tuple[int, int]]]:
    """A whole part of a conversation as one step."""
    return _short_table(letters) if len(letters) < 64 else _short_table.__wrapped__(letters)


def _as_step(letters: pd.Series) -> pd.Series:
    return letters.map(lambda x: [[n for way in row for n in way] for row in _table(x)])


def _borders(parts: pd.Series) -> pd.Series:
    """The states between the parts of each conversation, and the cost of its repair."""
    def borders(conversation: Sequence[dict]) -> list[dict]:
        steps = [[list(zip(row[::2], row[1::2])) for row in p["step"]] for p in conversation]
        end, cost = last_state(steps)
        states = [START, *crossings(steps, START, end)]
        return [{"part": p["part"], "enter": states[i], "leave": states[i + 1], "last": i + 2 == len(states), "cost": cost} for i, p in enumerate(conversation)]

    return parts.map(borders)


def _repairs(codes: pd.Series, enter: pd.Series, leave: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of a part in order: what is done, to which of its rows, and the role that results if it is a new one."""
    def repairs(codes: Sequence[str], enter: int, leave: int, last: bool) -> list[dict]:
        letters = [(letter, row) for row, copies in enumerate(codes) for letter in copies]
        out, state = [], enter
        for (letter, row), after in zip(letters, crossings([EDITS[x] for x, _ in letters], enter, leave)):
            for edit in EDITS[letter][state][after][1]:
                state = INSERTED[state] if edit == "I" else after
                out.append({"edit": edit, "row": row, "role": ROLES[state] if edit in "IR" else None})
        for edit in ENDING[state] if last else "":
            state = INSERTED[state]
            out.append({"edit": edit, "row": -1, "role": ROLES[state]})
        return out

    return pd.Series([repairs(*x) for x in zip(codes, enter, leave, last)])


def _parts(turns: DataFrame) -> DataFrame:
    """Conversations in order, cut where a partition ends: per part its ``rows``, their ``codes`` and numbers of faults.

    Rows are dealt by conversation and turn in order, so that a conversation of any length is
    spread over many tasks.  Equal rows become one row with a number before that.
    """
    text_or_empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", text_or_empty("role"), text_or_empty("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).withColumn("part", F.spark_partition_id())
    rows = stored(rows.withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256)), "conversation-repair")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = rows.join(rows.groupBy("conv_id", "said").agg(F.min(when).alias("first")), ["conv_id", "said"])

    initial, ending = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    letter = F.when(initial.isin(*WHOLE[:3]), initial).otherwise(WHOLE[3])
    gone = F.translate(letter, WHOLE, GONE)
    fault = (F.when(ending == "", "blank").when(when != F.col("first"), "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    code = F.when(F.col("fault").isin("blank", "duplicate"), gone).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = rows.withColumn("fault", fault).withColumn("code", F.concat(code, F.repeat(gone, F.col("copies") - 1)))
    repeated = F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.col("fault") != "blank", F.col("copies") - 1).otherwise(0)
    parts = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "code"))).alias("rows"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(repeated).alias("duplicate"), F.count_if(F.col("fault") == "truncated").alias("truncated"))
    return stored(parts.withColumn("codes", F.col("rows.code")), "conversation-repair")


def _repaired(parts: DataFrame) -> DataFrame:
    """Every part with its ``edits``, the ``turns`` that they leave (``role``, ``text``) and the ``cost`` of the whole conversation."""
    as_step = F.pandas_udf(_as_step, "array<array<long>>")
    borders_of = F.pandas_udf(_borders, "array<struct<part:int,enter:int,leave:int,last:boolean,cost:long>>")
    repairs = F.pandas_udf(_repairs, "array<struct<edit:string,row:int,role:string>>")
    steps = parts.select("conv_id", "part", as_step(F.array_join("codes", "")).alias("step"))
    borders = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "step"))).alias("parts"))
    borders = borders.select("conv_id", F.explode(borders_of("parts")).alias("b")).select("conv_id", "b.*")
    edited = parts.select("conv_id", "part", "codes").join(borders, ["conv_id", "part"]).select(
        "conv_id", "part", "cost", repairs("codes", "enter", "leave", "last").alias("edits"))
    old = lambda e: F.get("rows", e["row"])
    turn = lambda e: F.struct(F.coalesce(e["role"], old(e)["role"]).alias("role"), F.when(e["edit"] == "I", "").otherwise(old(e)["text"]).alias("text"))
    return parts.select("conv_id", "part", "rows").join(edited, ["conv_id", "part"]).select(
        "conv_id", "part", "cost", F.array_join("edits.edit", "").alias("edits"),
        F.transform(F.filter("edits", lambda e: e["edit"] != "D"), turn).alias("turns"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id``, ``part``, ``place``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns
    count in the order of ``turn`` (NULL first), then of role and text; ``part`` and ``place``
    give their order after the repair.  Blank turns, and turns that repeat an earlier role and text,
    go.  The others are kept, get another role or go, and empty turns are inserted,
    whichever costs least, until a conversation is an optional system turn and pairs of a user
    and an assistant turn, or empty.  A NULL role or text counts as empty; rows with a NULL
    ``conv_id`` belong to no conversation and are left out.  An empty table gives an empty result.
    """
    return _repaired(_parts(turns)).select("conv_id", "part", F.posexplode("turns").alias("place", "t")).select("conv_id", "part", "place", "t.*")


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its parts in order; texts are hashed as they pass and not kept."""
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    conversations = groupby(rows, key=lambda row: row.conv_id)
    while batch := list(islice(map(_digest, conversations), 1000)):
        yield pd.DataFrame(batch, columns=["conv_id", "audit", "repaired_sha256"])


def _digest(conversation: tuple) -> tuple[int, str, str]:
    digest, audit, between = hashlib.sha256(), [], ""
    for part in conversation[1]:
        audit.append(part.edits)
        if part.said:
            digest.update((between + part.said).encode())
            between = "\n"
    return conversation[0], "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair does, one row per ``conv_id``.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by
    their first fault, and ``illegal`` the neighbours whose roles may not follow each other.
    ``cost`` is that of the cheapest repair, ``audit`` its edits in order (K keep, R new role, D delete,
    I insert; of equally cheap ones the first in ASCII order), and ``repaired_sha256`` the
    digest of the repaired turns as ``role:text`` lines.  NULL values count as in
    ``repair_conversations``.
    """
    parts = _parts(turns)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = turns.where("conv_id is not null").groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))

    roles = F.translate(F.array_join("codes", ""), CUT + GONE, WHOLE + WHOLE)
    legal = lambda column: F.regexp_count(column, F.lit("(?=su|ua|au)"))
    # Neighbours in two parts: the last role of one and the first of the next, with a blank between first and last.
    ends = F.array_join(F.sort_array(F.collect_list(F.struct("part", F.concat(F.left("roles", F.lit(1)), F.lit(" "), F.right("roles", F.lit(1))).alias("ends"))))["ends"], "")
    faults = parts.withColumn("roles", roles).groupBy("conv_id").agg(
        *(F.sum(name).cast("long").alias(name) for name in ("blank", "duplicate", "truncated")),
        (F.sum(F.length("roles")) - 1 - F.sum(legal("roles")) - legal(ends)).cast("long").alias("illegal"))

    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = stored(_repaired(parts).select("conv_id", "part", "cost", "edits", said.alias("said")), "conversation-repair")
    in_order = repaired.drop("cost").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = in_order.mapInPandas(_digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string")
    costs = repaired.groupBy("conv_id").agg(F.max("cost").alias("cost"))
    return numbers.join(faults, "conv_id").join(costs, "conv_id").join(digests, "conv_id")
