"""Repairing the structure of conversations with as few edits as possible.

A conversation should be an optional system turn and then pairs of a user and an assistant turn,
without blank or repeated turns. Keeping a turn is free, giving it another role costs 2, deleting
it 3, inserting an empty turn 2, and a kept turn that breaks off mid-sentence 1.

Each turn becomes one symbol, its role and fault, so a conversation becomes a word. Sorted by
their ends, words form an automaton that shares suffixes: each node holds, for every state of the
grammar, the cost to the end and the next edits. Conversations that end alike share its nodes, and
only the path of the word at hand stays in memory.

Null roles and texts count as one space, null turn numbers come first. Turns with the same number
are ordered by role and text. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir

SPACES = " \t\n\v\f\r"
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = "-"
ORDER = ("conv_id", "turn", "role", "head", "digest")
BATCH_BYTES = 1 << 22

State = tuple[int, str, int]  # cost to the end, edits before the next node, state there


def with_inserts(choices: list[State]) -> tuple[State, ...]:
    """The cheapest edits from each state, where empty turns may be inserted first."""
    best = choices
    for _ in EXPECTED:
        inserted = [best[EXPECTED[state]] for state in EXPECTED]
        best = [min(choices[state], (cost + INSERT, "I" + edits, to)) for state, (cost, edits, to) in enumerate(inserted)]
    return tuple(best)


NOWHERE = 1 << 20
END = with_inserts([(0, "", START), (NOWHERE, "", SYSTEM), (NOWHERE, "", USER), (0, "", ASSISTANT)])


@lru_cache(maxsize=None)
def node_before(symbol: str, ahead: tuple[int, ...]) -> tuple[State, ...]:
    """The node of a turn in front of a node with the costs ``ahead``.

    Edits that cost the same differ in their first letter, so the first of them in the alphabet
    also starts the first audit. Relative costs are few, hence so are the distinct nodes.
    """
    choices = []
    for state, expected in EXPECTED.items():
        options = [(DELETE + ahead[state], "D", state)]
        if symbol != MUST_GO:
            extra = CUT_OFF if symbol.isupper() else 0
            role = ROLES.get(symbol.lower())
            if role == expected or (state, role) == (START, SYSTEM):
                options.append((extra + ahead[role], "K", role))
            options.append((RENAME + extra + ahead[expected], "R", expected))
        choices.append(min(options))
    return with_inserts(choices)


class SuffixAutomaton:
    """The path of one word from its end; the next word continues from the suffix it shares."""

    def __init__(self) -> None:
        self.word, self.nodes, self.costs = "", [END], [0]
        self.result = (0, "")

    def repair(self, backwards: str) -> tuple[int, str]:
        """Least cost and first audit of a word given from its end to its start."""
        if backwards == self.word:
            return self.result
        shared = len(os.path.commonprefix([self.word, backwards]))
        del self.nodes[shared + 1:], self.costs[shared + 1:]
        for symbol in backwards[shared:]:
            costs = [cost for cost, _, _ in self.nodes[-1]]
            least = min(costs)
            self.nodes.append(node_before(symbol, tuple(cost - least for cost in costs)))
            self.costs.append(self.costs[-1] + least)
        state, edits = START, []
        for node in reversed(self.nodes):
            _, edit, state = node[state]
            edits.append(edit)
        self.word, self.result = backwards, (self.costs[-1] + self.nodes[-1][START][0], "".join(edits))
        return self.result


def add_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton()
    for batch in batches:
        found = [automaton.repair(word) for word in batch.column("backwards").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([cost for cost, _ in found], pa.int64()),
             pa.array([audit for _, audit in found], pa.string())], ["conv_id", "cost", "audit"])


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The four columns without nulls in role and text, and short columns that order equal turn numbers."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.substring(text, 1, 32).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def initial(role: str = "role") -> Column:
    letter = F.substring(role, 1, 1)
    return F.when(letter.isin(*ROLES), letter).otherwise(F.lit("x"))


def assess_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cost and edits of its cheapest repair.

    ``rows``: conv_id, turn, role, text. Returns conv_id, gaps (turn numbers missing between the
    first and the last), blank, duplicate, truncated, illegal (neighbours that the grammar forbids),
    cost and audit: the initials of Keep, Rerole, Delete and Insert in order.

    Texts stay out of the shuffles. Turns are put in order by ranges, so a conversation may span
    many tasks; a task gathers the symbols of its own range, one letter a turn.
    """
    spark = rows.sparkSession
    run = new_run_dir(spark, "conversations")
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    (ordered_turns(rows).select(*ORDER, initial().alias("initial"), last.alias("last"))
     .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{run}/turns"))
    turns = spark.read.parquet(f"{run}/turns")

    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    blank = F.col("last") == ""
    duplicate = ~blank & F.col("first").isNull()
    truncated = ~blank & ~duplicate & ~F.col("last").isin(".", "!", "?")
    symbol = (F.when(blank | duplicate, F.lit(MUST_GO)).when(truncated, F.upper("initial")).otherwise(F.col("initial")))
    faults = {"blank": blank, "duplicate": duplicate, "truncated": truncated}
    parts = turns.join(first, "place", "left").groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", symbol.alias("symbol")))).alias("turns"),
        *[F.count_if(fault).alias(name) for name, fault in faults.items()])
    words = parts.select("conv_id", *faults, F.struct(
        "part", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.symbol", "").alias("symbols")).alias("word"))
    whole = words.groupBy("conv_id").agg(F.sort_array(F.collect_list("word")).alias("words"), *[F.sum(name).alias(name) for name in faults])
    initials = F.array_join("words.initials", "")
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    (whole.select("conv_id", *faults, (F.char_length(initials) - 1 - legal).cast("long").alias("illegal"),
                  F.reverse(F.array_join("words.symbols", "")).alias("backwards"))
     .write.parquet(f"{run}/words"))
    words = spark.read.parquet(f"{run}/words")

    # The id splits a word that very many conversations share; long words need only their last turns here.
    by_end = words.select("conv_id", "backwards").repartitionByRange(F.substring("backwards", 1, 64), "conv_id")
    schema = by_end.select("conv_id", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema
    repairs = by_end.sortWithinPartitions("backwards").mapInArrow(add_repairs, schema)
    out = words.drop("backwards")
    for other in (gaps, repairs):
        other = other.withColumnRenamed("conv_id", "_conv_id")
        out = out.join(other, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
    return out.select("conv_id", "gaps", *faults, "illegal", "cost", "audit")


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns as they should be. Each conversation's audit comes before its turns."""
    names = ["conv_id", "place", "role", "text", "edit"]
    rows, size, schema = [], 0, None
    edits, conv_id, place, expected = iter(()), None, 0, USER

    def inserted() -> Iterator[tuple]:
        """Empty turns up to the next edit of an existing turn, which is left in ``edit``."""
        nonlocal edit, place, expected
        for edit in edits:
            if edit != "I":
                return
            yield conv_id, place, "user" if expected == USER else "assistant", "", "I"
            place, expected = place + 1, EXPECTED[expected]
        edit = None

    edit = None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()),
                                      *[(name, pa.string()) for name in names[2:]]])
        for number, audit, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                rows.extend(inserted())
                edits, conv_id, place, expected = iter(audit), number, 0, USER
                continue
            rows.extend(inserted())
            if edit != "D":
                if edit == "R":
                    role = "user" if expected == USER else "assistant"
                rows.append((conv_id, place, role, text, edit))
                place, expected = place + 1, EXPECTED[ROLES[role[0]]]
                size += len(text)
            if size > BATCH_BYTES or len(rows) > 10000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
    rows.extend(inserted())
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_conversations(rows: DataFrame, assessed: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text and the edit that made each.

    ``assessed`` comes from ``assess_conversations`` on the same rows. A conversation's turns come
    one after another in one partition; they pass through its task and are never held together.
    """
    turns = ordered_turns(rows).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(assessed.select("conv_id", "audit"), allowMissingColumns=True)
    lined = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
    schema = rows.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.lit("").alias("edit")).schema
    return lined.select("conv_id", "audit", "role", "text").mapInArrow(apply_edits, schema)


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines; its turns come one after another."""
    done, current, digest, kind = [], None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, place, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest:
        done.append((current, digest.hexdigest()))
    if done:
        ids, digests = zip(*done)
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What ``assess_conversations`` returns, and the SHA-256 of each repaired conversation."""
    spark = rows.sparkSession
    folder = new_run_dir(spark, "assessed")
    assess_conversations(rows).write.parquet(folder)
    assessed = spark.read.parquet(folder)
    repaired = repair_conversations(rows, assessed)
    schema = repaired.select(F.col("conv_id").alias("conv_id"), F.lit("").alias("repaired_sha256")).schema
    digests = repaired.mapInArrow(digest_turns, schema).withColumnRenamed("conv_id", "_conv_id")
    joined = assessed.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    return joined.fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
