"""Conversation repair against a search through all edits, on chat turns made up for the tests."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm.conversations import check_messages, repair_plans, repaired_messages
from salesmart.llm.queries import conversation_repairs

MESSAGES = "conv_id long, turn long, role string, text string, position string"
LEGAL = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        if not stripped:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        elif stripped[-1] not in ".!?":
            found.append("truncated")
        else:
            found.append(None)
        seen.add((role, text))
    return found


def every_repair(rows, inserts):
    """All (cost, audit, messages) of the rows, with at most so many insertions before each and after the last."""
    new = [("I", 5, (role, "")) for role in ("user", "assistant")]
    choices = []
    for (role, text), fault in zip(rows, faults(rows)):
        options = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            more = 5 if fault else 0
            options += [("K", more, (role, text)), *(("R", 1 + more, (r, text)) for r in ("user", "assistant"))]
        choices.append(options)
    gap = [seq for n in range(inserts + 1) for seq in itertools.product(new, repeat=n)]
    parts = [gap]
    for options in choices:
        parts += [[(o,) for o in options], gap]
    for steps in itertools.product(*parts):
        edits = [e for step in steps for e in step]
        kept = [m for _, _, m in edits if m]
        if LEGAL.fullmatch("".join(role[:1] for role, _ in kept)) and all(role for role, _ in kept):
            yield sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), kept


def test_repairs_are_the_cheapest(spark):
    rng = np.random.default_rng(3)
    roles = ["system", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Well", " \t", "Why? \n", "é.", "Yes."]
    talks = {i: [(str(rng.choice(roles)), str(rng.choice(texts))) for _ in range(i % 4)] for i in range(120)}
    talks[500] = [("user", "Hi."), ("assistant", "Hello.")]
    rows = [(i, turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    checked = check_messages(spark.createDataFrame(rows, MESSAGES))
    plans = repair_plans(checked).checkpoint()
    found = {r.conv_id: r for r in plans.collect()}
    repaired = {}
    for r in repaired_messages(checked, plans).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in talks.items():
        if not talk:
            assert i not in found
            continue
        cost, audit, messages = min(every_repair(talk, 1))
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert repaired.get(i, []) == messages
        assert [found[i].blank, found[i].duplicate, found[i].truncated] == [
            faults(talk).count(f) for f in ("blank", "duplicate", "truncated")
        ]
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(talk)]
        assert found[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_conversations(spark):
    rows = [
        (None, 0, "user", "A.", "x"),
        (None, 1, "assistant", "B.", "x"),
        (1, None, None, None, "x"),
        (2, 3, "assistant", "Last.", "x"),
        (2, None, "user", "First.", "x"),
        (2, 7, "user", "Last.", "x"),
        (2, 7, "user", "Last.", "x"),
    ]
    found = {r.conv_id: r for r in conversation_repairs(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert (found[None].audit, found[None].cost) == ("KK", 0)
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert found[None].repaired_sha256 == digest("user:A.\nassistant:B.")
    assert (found[1].audit, found[1].gaps, found[1].repaired_sha256) == ("D", 0, digest(""))
    assert (found[2].audit, found[2].gaps, found[2].duplicate) == ("KKDD", 3, 1)
    empty = spark.createDataFrame([], MESSAGES)
    assert conversation_repairs(empty).count() == 0


def test_long_conversation(spark):
    """The work per message does not grow with the conversation."""
    rows = spark.range(100_000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    plan = repair_plans(check_messages(rows)).first()
    assert (plan.cost, plan.audit) == (0, "K" * 100_000)
