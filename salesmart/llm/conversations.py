"""Repairing the structure of conversations: who speaks when, and which messages are whole.

A conversation should be empty, or an optional system message followed by pairs of a
user's message and an assistant's answer.  ``check_messages`` names the first fault of
every message.  ``repair_plans`` finds each conversation's cheapest edits, and
``repaired_messages`` carries them out.

Each conversation is reduced to a signature, one letter a message.  Signatures that end
alike share the nodes of one automaton, built from the end: a node stands for a suffix.
It holds what that suffix costs at least from each state of the grammar, and the edit to
start with.  Sorted by their reversed text, signatures with a common suffix lie next to
each other, so every task keeps only the nodes of the signature at hand and computes a
shared node once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fault names in the order they are looked for.
FAULTS = ("blank", "duplicate", "truncated")

# Edit letters and their costs; a truncated message that stays costs TRUNCATED more.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5

# Grammar states: nothing yet, after the system's, the user's and the assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTED = (START, ASSISTANT)
# The role that may be inserted or assigned in each state, and the state it leads to.
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {"u": "user", "a": "assistant"}

NEVER = 1 << 40


def check_messages(messages: DataFrame) -> DataFrame:
    """Messages with their ``position`` in the conversation (from 1), ``fault`` and ``follows``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; only these are kept.  Messages go by
    turn, nulls first, then by role and text; null roles and texts count as empty.  A
    fault is ``blank`` (nothing but white space), ``duplicate`` (same role and text as an
    earlier message), ``truncated`` (no full stop, exclamation or question mark at the
    end) or null.  ``follows`` says whether the role may follow the one before it.

    All windows work on rows dealt out by conversation and stream through them, so a very
    long conversation needs time but no memory of its own.
    """
    filled = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(in_order), F.left("role", F.lit(1)))
    placed = filled.select("*", F.row_number().over(in_order).alias("position"), pair.alias("pair"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), FAULTS[0])
        .when(F.row_number().over(alike) > 1, FAULTS[1])
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), FAULTS[2])
    )
    follows = F.col("pair").isNull() | F.col("pair").isin("su", "ua", "au")
    return placed.select("conv_id", "turn", "role", "text", "position", fault.alias("fault"), follows.alias("follows"))


def signature_letter(role: Column, fault: Column) -> Column:
    """``-`` for a message that has to go, else the role's initial, in upper case if truncated.

    Roles other than system, user and assistant are ``x``.
    """
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        F.when(fault.isin(*FAULTS[:2]), "-").when(fault == FAULTS[2], F.upper(known)).otherwise(known)
    )


@lru_cache(maxsize=1 << 16)
def step_back(letter: str, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Least cost and first edit in each state before a message, from the costs after it.

    With an empty ``letter`` there is no message left.  Equally cheap edits go by their
    letter; every edit has its own, so no longer comparison is needed.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        cost = {}
        if letter:
            role, more = letter.lower(), TRUNCATED if letter.isupper() else 0
            cost["D"] = COSTS["D"] + ahead[state]
            if letter != "-":
                cost["R"] = COSTS["R"] + more + ahead[AFTER[NEXT_ROLE[state]]]
                if role == NEXT_ROLE[state] or (role, state) == ("s", START):
                    cost["K"] = COSTS["K"] + more + ahead[AFTER[role]]
        elif state in ACCEPTED:
            cost[" "] = 0
        options.append(cost)
    least = [min(cost.values(), default=NEVER) for cost in options]
    for _ in range(3):  # one insertion can lead to the next
        least = [min(c, COSTS["I"] + least[AFTER[NEXT_ROLE[s]]]) for s, c in enumerate(least)]
    edits = ""
    for state, cost in enumerate(options):
        cost["I"] = COSTS["I"] + least[AFTER[NEXT_ROLE[state]]]
        edits += min(edit for edit, c in cost.items() if c == least[state])
    return tuple(least), edits


class SuffixAutomaton:
    """The nodes of one signature, from its end; the next signature reuses what it shares.

    Costs are kept relative to the cheapest state of their node.  They then take few
    different values, and ``step_back`` computes each case once.
    """

    def __init__(self):
        costs, edits = step_back("", ())
        self.signature = ""
        self.relative = [costs]
        self.base = array("q", [0])
        self.edits = [edits]

    def move_to(self, signature: str) -> None:
        """Make the nodes those of ``signature``, keeping the ones of the common suffix."""
        shared, most = 0, min(len(signature), len(self.signature))
        while shared < most and signature[-1 - shared] == self.signature[-1 - shared]:
            shared += 1
        del self.relative[shared + 1 :], self.base[shared + 1 :], self.edits[shared + 1 :]
        for letter in reversed(signature[: len(signature) - shared]):
            costs, edits = step_back(letter, self.relative[-1])
            least = min(costs)
            self.relative.append(tuple(c - least for c in costs))
            self.base.append(self.base[-1] + least)
            self.edits.append(edits)
        self.signature = signature

    def repair(self, signature: str) -> tuple[int, str, list[int], list[str]]:
        """Cost and audit, and the place and new role of every message that results.

        An inserted message has place 0; a kept role is given as an empty string.
        """
        self.move_to(signature)
        audit, places, roles = [], [], []
        state, node = START, len(signature)
        while (edit := self.edits[node][state]) != " ":
            audit.append(edit)
            place = len(signature) - node + 1
            if edit != "I":
                node -= 1
            if edit == "D":
                continue
            role = signature[place - 1].lower() if edit == "K" else NEXT_ROLE[state]
            places.append(0 if edit == "I" else place)
            roles.append("" if edit == "K" else ROLE_NAMES[role])
            state = AFTER[role]
        return self.base[-1] + self.relative[-1][START], "".join(audit), places, roles


PLAN = "cost bigint, audit string, places array<bigint>, roles array<string>"


def repair_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the repair of each signature; equal signatures in a row are worked out once."""
    automaton, plan = SuffixAutomaton(), None
    for batch in batches:
        plans = []
        for signature in batch["signature"].to_pylist():
            if plan is None or signature != automaton.signature:
                plan = automaton.repair(signature)
            plans.append(plan)
        cost, audit, places, roles = zip(*plans) if plans else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch[name] for name in batch.schema.names),
                pa.array(cost, pa.int64()),
                pa.array(audit, pa.string()),
                pa.array(places, pa.list_(pa.int64())),
                pa.array(roles, pa.list_(pa.string())),
            ],
            names=[*batch.schema.names, "cost", "audit", "places", "roles"],
        )


def repair_plans(checked: DataFrame) -> DataFrame:
    """One row per conversation of ``check_messages`` with its faults and cheapest repair.

    ``gaps`` counts the turns missing between the first and the last one, ``illegal`` the
    messages whose role may not follow the one before.  ``cost`` is the price of the
    repair and ``audit`` its edits in order: K keeps a message, R gives it the other
    role, D deletes it and I inserts an empty one.  ``places`` and ``roles`` describe the
    resulting messages for ``repaired_messages``.

    A signature, like the audit, has one letter a message and must fit into one row.
    """
    letter = F.struct("position", signature_letter(F.col("role"), F.col("fault")).alias("letter"))
    found = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.count_if(~F.col("follows")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(letter)), lambda m: m["letter"]), "").alias("signature"),
    )
    backwards = found.withColumn("_backwards", F.reverse("signature"))
    in_order = backwards.repartitionByRange("_backwards", "conv_id").sortWithinPartitions("_backwards").drop("_backwards")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_order.schema.fields)
    return in_order.mapInArrow(repair_signatures, f"{schema}, {PLAN}").drop("signature")


def repaired_messages(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages after repair: ``conv_id``, ``position`` (from 1), ``role`` and ``text``.

    Messages meet their place in the plan by conversation and position, so the rows of a
    long conversation are spread over all tasks.
    """
    results = plans.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("at", "result")).select(
        "conv_id", (F.col("at") + 1).alias("position"), F.col("result.places").alias("place"), F.col("result.roles").alias("new_role")
    )
    old = checked.select(F.col("conv_id").alias("_conv_id"), F.col("position").alias("_place"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place"))
    return results.join(old, same, "left").select(
        "conv_id",
        "position",
        F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
