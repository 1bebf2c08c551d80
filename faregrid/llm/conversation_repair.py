"""Repair of conversations by the cheapest edits.

A whole conversation is an optional system turn and then pairs of a user and an assistant turn. What it costs to finish from
a turn on depends only on the last role kept, so four costs, worked out from the end backwards, decide every edit. They are
stored only at checkpoints: the turns are numbered in order and cut into blocks about as long as the square root of the
longest conversation, each block is summed up by what it costs to cross, and the costs at the end of each block follow from
these sums. Then every block works out its own costs again, on its own, and walks forward from each role it may start with.
So even one conversation with most of all turns is repaired by many tasks, none of which holds more than a block of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.session import materialize

#: Costs of the edits, of keeping a truncated text, and of what is impossible.
REROLE, DELETE, INSERT, TRUNCATED, NEVER = 1, 2, 5, 5, 1 << 60
#: The last role kept, none at first, and the role that may follow; a system turn may also stand first.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
INITIALS = " sua"
#: What finishing costs after the last turn.
AT_END = [0, 2 * INSERT, INSERT, 0]
#: Blocks hold at least so many turns.
LEAST_BLOCK = 256

SPACES = r"\x20\x09-\x0D"
BLANK, TRUNCATED_TEXT, DUPLICATE = "blank", "truncated", "duplicate"


def before(code: int, surplus: int, after: list[int]) -> list[int]:
    """Costs before a turn by those after it. ``code`` is the initial's number, plus 4 if truncated; below 0, nothing can be
    kept. ``surplus`` copies must go besides."""
    after = [cost + DELETE * surplus for cost in after]
    if code < 0:
        return after
    initial, cut = code & 3, TRUNCATED * (code >> 2)
    costs = [min(after[state] + DELETE, after[role] + cut + REROLE * (initial != role)) for state, role in enumerate(FOLLOWING)]
    if initial == SYSTEM:
        costs[START] = min(costs[START], after[SYSTEM] + cut)
    costs[USER], costs[ASSISTANT] = min(costs[USER], costs[ASSISTANT] + INSERT), min(costs[ASSISTANT], costs[USER] + INSERT)
    return [min(costs[state], costs[USER] + INSERT) for state in (START, SYSTEM)] + costs[USER:]


def backward(codes: list[int], surplus: list[int], after: list[int]) -> list[list[int]]:
    """Costs before each turn of a block, and after its last."""
    costs = [after]
    for code, extra in zip(reversed(codes), reversed(surplus)):
        costs.append(before(code, extra, costs[-1]))
    return costs[::-1]


def walk(codes: list[int], surplus: list[int], costs: list[list[int]], state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits of each turn, least in ASCII order among equals, and the last role kept.

    ``D`` deletes a copy, ``K`` keeps it, ``Ru`` and ``Ra`` make it a user's or assistant's, ``Iu`` and ``Ia`` insert one.
    """
    edits = []
    for code, extra, now, after in zip(codes, surplus, costs, costs[1:]):
        own = ""
        while code >= 0:
            initial, role, left = code & 3, FOLLOWING[state], now[state] - DELETE * extra
            cut = TRUNCATED * (code >> 2)
            if after[state] + DELETE == left:
                own += "D"
                break
            if now[role] + INSERT == now[state]:
                own, state = own + "I" + INITIALS[role], role
                continue
            kept = SYSTEM if state == START and initial == SYSTEM else role
            if initial == kept and after[kept] + cut == left:
                own, state = own + "K", kept
            else:
                own, state = own + "R" + INITIALS[role], role
            break
        edits.append(own + "D" * extra)
    while last and costs[-1][state]:
        state = FOLLOWING[state]
        edits[-1] += "I" + INITIALS[state]
    return edits, state


def _mapped(rows: DataFrame, schema: str, work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """What ``work`` makes of the rows of each partition, which come one after another."""
    kinds = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
                               "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()),
                               "array<array<string>>": pa.list_(pa.list_(pa.string()))}[kind]) for name, kind in
                       (column.split(" ") for column in schema.split(", "))])

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in work(row for batch in given for row in batch.to_pylist()):
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, kinds)
                held = []
        yield pa.RecordBatch.from_pylist(held, kinds)

    return rows.mapInArrow(batches, schema)


def _crossed(rows: Iterator[dict]) -> Iterator[dict]:
    """Add what it costs to cross a block from each role to each; only blocks that a conversation may enter need it."""
    for row in rows:
        ways = [[NEVER * (end != state) for state in range(4)] for end in range(4)] if row["entered"] else []
        row["crossing"] = [cost for after in ways for cost in backward(row["codes"], row["surplus"], after)[0]]
        yield row


def _ahead(rows: Iterator[dict]) -> Iterator[dict]:
    """Add the costs after each block; a conversation's blocks come last first."""
    conversation = costs = None
    for row in rows:
        last = conversation is None or conversation != row["conversation"]
        conversation, costs = row["conversation"], AT_END if last else costs
        crossing = row.pop("crossing")
        yield row | {"ahead": costs, "last": last}
        if crossing:
            costs = [min(costs[end] + crossing[4 * end + state] for end in range(4)) for state in range(4)]


def _walked(rows: Iterator[dict]) -> Iterator[dict]:
    """Add a block's edits, and the role it ends with, for each role it may start with."""
    for row in rows:
        codes, surplus = row.pop("codes"), row.pop("surplus")
        costs = backward(codes, surplus, row["ahead"])
        found = [walk(codes, surplus, costs, state, row["last"]) for state in range(4 if row["entered"] else 1)]
        yield row | {"ways": [edits for edits, _ in found], "ends": [end for _, end in found]}


def _chosen(rows: Iterator[dict]) -> Iterator[dict]:
    """The edits of each block from the role that the one before ends with; a conversation's blocks come in order."""
    conversation, state = None, START
    for row in rows:
        state = state if conversation == row["conversation"] else START
        conversation = row["conversation"]
        yield {"places": row["places"], "edits": row["ways"][state]}
        state = row["ends"][state]


def fault(first: Column) -> Column:
    """The first fault of a turn, or null. ``first`` tells whether its role and text appear for the first time."""
    return (F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK).when(~first, DUPLICATE)
            .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), TRUNCATED_TEXT))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation whole.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken in the order of
    ``turn``, null first, then of role and text. A null role or text counts as one space, a null id is a conversation of its
    own. Roles are told apart by their initials s, u and a. A turn is blank, a duplicate of an earlier turn of equal role and
    text, or truncated if its last character isn't one of ``.!?``; white space doesn't count.

    Keeping a turn costs nothing, giving it another role 1, deleting it 2, inserting an empty one 5, and keeping a truncated
    one 5 more. Blank turns and duplicates must go. Returns one row for equal turns together, with their number (``copies``),
    the ``fault`` of the first, the turn's ``place`` in the order of all turns, and ``edits`` as :func:`walk` gives them.
    An empty table gives an empty one.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = materialize(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
                       .withColumn("said", F.sha2("text", 256)))
    firsts = rows.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("who"), F.col("said").alias("what")).agg(
        F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("who")) & (F.col("said") == F.col("what"))
    rows = rows.join(firsts, same).withColumn("fault", fault(F.col("turn").eqNullSafe(F.col("first.turn")))).drop(*firsts.columns, "said")
    order = ["conv_id", "turn", "role", "text"]
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    length = max(LEAST_BLOCK, round(longest ** 0.5))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    initial = F.when(F.col("role").rlike("^[sua]"), F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1).otherwise(0)
    kept = F.col("fault").isNull() | (F.col("fault") == TRUNCATED_TEXT)
    code = F.when(kept, initial + F.when(F.col("fault").isNull(), 0).otherwise(4)).otherwise(-1).cast("int")
    turn = F.struct("place", code.alias("code"), (F.col("copies") - kept.cast("int")).alias("surplus"))
    blocks = (rows.groupBy(F.coalesce(F.concat(F.lit("="), "conv_id"), F.lit("")).alias("conversation"),
                           (F.col("place") - within + F.floor(within / length)).alias("block"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns"), (F.min(within) % length == 0).alias("entered"))
              .select("conversation", "block", "entered", F.col("turns.place").alias("places"), F.col("turns.code").alias("codes"),
                      F.col("turns.surplus").alias("surplus")))
    named = "conversation string, block long, entered boolean, places array<long>"
    coded = f"{named}, codes array<int>, surplus array<long>"
    crossed = _mapped(blocks, f"{coded}, crossing array<long>", _crossed)
    ahead = _mapped(crossed.repartition("conversation").sortWithinPartitions("conversation", F.desc("block")),
                    f"{coded}, ahead array<long>, last boolean", _ahead)
    walked = _mapped(ahead.repartition("conversation", "block"), f"{named}, ways array<array<string>>, ends array<int>", _walked)
    chosen = _mapped(walked.repartition("conversation").sortWithinPartitions("conversation", "block"),
                     "places array<long>, edits array<string>", _chosen)
    edits = chosen.select(F.explode(F.arrays_zip("places", "edits")).alias("turn")).select(F.col("turn.places").alias("place"), "turn.edits")
    return rows.join(edits, "place")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role`` and ``text``, in the order of ``place`` and ``part``."""
    parts = repaired.select("conv_id", "place", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("(I[ua]|R[ua]|K)"), 1)).alias("part", "edit"))
    role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    return parts.select("conv_id", "place", "part", role.alias("role"), F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"))


def _reported(rows: Iterator[dict]) -> Iterator[dict]:
    """One report for each conversation of a sorted partition; texts pass through one at a time."""
    report = None
    for row in rows:
        if report is None or report["conv_id"] != row["conv_id"]:
            if report:
                yield _finished(report)
            report = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED_TEXT, "illegal", "cost"), 0) | {
                "conv_id": row["conv_id"], "audit": [], "digest": hashlib.sha256(), "lines": 0, "initial": None, "turn": None}
        if row["turn"] is not None:
            report["gaps"] += 0 if report["turn"] is None else max(0, row["turn"] - report["turn"] - 1)
            report["turn"] = row["turn"]
        report[BLANK if row["fault"] == BLANK else DUPLICATE] += row["copies"] - (row["fault"] in (None, TRUNCATED_TEXT))
        report[TRUNCATED_TEXT] += row["fault"] == TRUNCATED_TEXT
        initial = row["role"][:1]
        report["illegal"] += row["copies"] - 1 + (report["initial"] is not None and report["initial"] + initial not in ("su", "ua", "au"))
        report["initial"] = initial
        for edit in re.findall("D+|K|[IR].", row["edits"]):
            kind = edit[0]
            report["cost"] += {"D": DELETE * len(edit), "K": 0, "R": REROLE, "I": INSERT}[kind]
            report["audit"].append(edit if kind == "D" else kind)
            if kind == "D":
                continue
            report["cost"] += TRUNCATED * (kind != "I" and row["fault"] == TRUNCATED_TEXT)
            role = {"u": "user", "a": "assistant"}[edit[1]] if kind != "K" else row["role"]
            line = f"{role}:{'' if kind == 'I' else row['text']}"
            report["digest"].update(("\n" * (report["lines"] > 0) + line).encode())
            report["lines"] += 1
    if report:
        yield _finished(report)


def _finished(report: dict) -> dict:
    return report | {"audit": "".join(report["audit"]), "repaired_sha256": report["digest"].hexdigest()}


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`.

    ``gaps`` counts the numbers missing between its first and last ``turn``; ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault; ``illegal`` the neighbours whose roles can't follow each other. ``cost`` is that of all edits,
    ``audit`` has their initials in order, and ``repaired_sha256`` digests the repaired turns as lines ``role:text``. A digest
    is made in order, so a conversation's texts stream through one task, which never holds them together.
    """
    ordered = repaired.select("conv_id", "place", "turn", "role", "fault", "copies", "edits",
                              F.when(F.col("edits").rlike("[KR]"), F.col("text")).alias("text"))
    kind = repaired.schema["conv_id"].dataType.simpleString().replace("bigint", "long")
    return _mapped(ordered.repartition("conv_id").sortWithinPartitions("conv_id", "place"), f"conv_id {kind}, gaps long, blank long, duplicate long, "
                   "truncated long, illegal long, cost long, audit string, repaired_sha256 string", _reported)
