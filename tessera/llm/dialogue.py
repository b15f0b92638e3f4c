"""Faults of conversations and the cheapest edits that mend them.

A mended conversation is empty, or has an optional system message and then user and
assistant in turns. Its rows and the role that came last span a lattice, whose arcs
are edits with whole costs. Prices of its nodes are found with the auction
algorithm for shortest paths (Bertsekas, 1991): a path grows along an arc that its
end's price pays for exactly, and shrinks by one node when no arc is paid for, whose
price then rises to the cheapest one. At the end every price is the cost of the
cheapest way on, so the arcs that are paid for exactly are those of the cheapest
edits, and following the least letter gives the least audit.

Rows are numbered by a range-partitioned sort, so the texts of a conversation never
meet in one task's memory. What meets are two letters and a number for each row.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linededup import BLANKS
from tessera.operators.workdir import stored

DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5  # costs; keeping a row is free
BLANK_ROW, REPEATED_ROW, CUT_ROW, SOUND_ROW = "b", "d", "t", "."
START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
END = -1


def _arcs(initials: str, faults: str, node: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next node) of the edits at a node, 4 x row + last role; the end is reached without a letter."""
    row, last = divmod(node, 4)
    found = [("I", INSERT, 4 * row + NEXT[last])]
    if row == len(initials):
        return found + [("", 0, END)] if last in (START, ASSISTANT) else found
    found.append(("D", DELETE, node + 4))
    if faults[row] in (SOUND_ROW, CUT_ROW):
        extra = TRUNCATED if faults[row] == CUT_ROW else 0
        role = ROLE_OF.get(initials[row])
        found.append(("R", RENAME + extra, 4 * (row + 1) + NEXT[last]))
        if role == NEXT[last] or (role, last) == (SYSTEM, START):
            found.append(("K", extra, 4 * (row + 1) + role))
    return found


def prices(initials: str, faults: str) -> array:
    """The cost of the cheapest edits from every node to the end."""
    n = len(initials)
    price = array("q", bytes(32 * (n + 1)))
    final = bytearray(4 * (n + 1))
    for row in range(n, -1, -1):
        if row < n:
            least = min(price[4 * row + 4:4 * row + 8])
            price[4 * row:4 * row + 4] = array("q", [least] * 4)  # no more than any way on can cost
        for origin in range(4 * row, 4 * row + 4):
            path = [origin]
            while not final[origin]:
                cost, following = min((cost + (price[to] if to != END else 0), to) for _, cost, to in _arcs(initials, faults, path[-1]))
                if price[path[-1]] < cost:
                    price[path[-1]] = cost
                    if len(path) > 1:
                        path.pop()
                elif following == END or final[following]:
                    for node in path:
                        final[node] = 1
                else:
                    path.append(following)
    return price


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rename, Delete, Insert) of the cheapest edits, the least string of equally cheap ones."""
    price, node, letters = prices(initials, faults), START, []
    while node != END:
        letter, _, node = min(arc for arc in _arcs(initials, faults, node)
                              if price[node] == arc[1] + (price[arc[2]] if arc[2] != END else 0))
        letters.append(letter)
    return price[START], "".join(letters)


def _mended(initials: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """(row, new role) of every message left by the edits: no row for an inserted one, no role where it is kept."""
    row, last = 0, START
    for letter in audit:
        if letter == "K":
            last = ROLE_OF[initials[row]]
            yield row, None
        elif letter != "D":
            last = NEXT[last]
            yield None if letter == "I" else row, NAMES[last]
        row += letter != "I"


def numbered(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `at`, which ascends within conversations by turn (nulls first), role and text."""
    order = ["conv_id", "turn", "role", "text"]
    texts = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    # the first letters suffice to deal rows out; whole texts would be sampled to the driver
    ranged = texts.repartitionByRange("conv_id", "turn", F.left("role", F.lit(16)), F.left("text", F.lit(16)))
    return stored(ranged.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "numbered-messages")


def faults(messages: DataFrame) -> DataFrame:
    """at, conv_id, turn, initial and fault (the first that applies) of every row of `numbered`."""
    visible = F.btrim("text", F.lit(BLANKS))
    firsts = messages.groupBy("conv_id", F.xxhash64("role", "text"), F.hash("text", "role")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    initial = F.left("role", F.lit(1))
    marked = messages.select("at", "conv_id", "turn", F.when(initial.isin(*ROLE_OF), initial).otherwise("?").alias("initial"),
                             (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    return marked.join(firsts, "at", "left").select(
        "at", "conv_id", "turn", "initial",
        F.when(F.col("blank"), BLANK_ROW).when(F.col("is_first").isNull(), REPEATED_ROW).when(F.col("cut"), CUT_ROW)
        .otherwise(SOUND_ROW).alias("fault"))


def audits(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of the cheapest edits, and the messages they leave.

    `left` has an entry for each message: the row's `at`, null if inserted, and its new role, null if kept.
    """
    def count(fault: str):
        return F.count_if(F.col("fault") == fault)

    turns = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    talks = marked.groupBy("conv_id").agg(
        turns.alias("gaps"), count(BLANK_ROW).alias("blank"), count(REPEATED_ROW).alias("duplicate"), count(CUT_ROW).alias("truncated"),
        F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("rows"))
    talks = talks.select("conv_id", "gaps", "blank", "duplicate", "truncated", F.col("rows.at").alias("at"),
                         F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"))
    kept = ["conv_id", "gaps", "blank", "duplicate", "truncated"]
    left = pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                initials, found = one["initials"][0].as_py(), one["faults"][0].as_py()
                cost, audit = cheapest_edits(initials, found)
                at = one["at"][0].values
                messages = [{"at": None if row is None else at[row].as_py(), "role": role} for row, role in _mended(initials, audit)]
                illegal = sum(pair not in LEGAL_PAIRS for pair in zip(initials, initials[1:]))
                yield pa.RecordBatch.from_arrays(
                    [*(one[c] for c in kept), pa.array([illegal], pa.int64()), pa.array([cost], pa.int64()), pa.array([audit]),
                     pa.array([messages], left)], [*kept, "illegal", "cost", "audit", "left"])

    schema = ", ".join(f"{c} {kind}" for c, kind in talks.select(*kept).dtypes)
    return talks.mapInArrow(run, f"{schema}, illegal long, cost long, audit string, left array<struct<at: long, role: string>>")


def mended_messages(messages: DataFrame, audited: DataFrame) -> DataFrame:
    """conv_id, step (from 0), role and text of what the edits leave of every conversation."""
    steps = audited.select("conv_id", F.posexplode("left").alias("step", "m")).select("conv_id", "step", "m.at", F.col("m.role").alias("new"))
    new = steps.where("at is null").select("conv_id", "step", F.col("new").alias("role"), F.lit("").alias("text"))
    old = steps.drop("conv_id").where("at is not null").join(messages, "at").select("conv_id", "step", F.coalesce("new", "role").alias("role"), "text")
    return old.unionByName(new)


def message_digests(mended: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, over `role:text` of its messages joined by newlines, read one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed():
            return pa.RecordBatch.from_arrays([now, pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

        now = digest = None
        for batch in batches:
            for k, (role, text) in enumerate(zip(batch["role"].to_pylist(), batch["text"].to_pylist())):
                here = batch["conv_id"].slice(k, 1)
                if digest is not None and here.equals(now):
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        yield closed()
                    now, digest = here, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield closed()

    ordered = mended.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {dict(mended.dtypes)['conv_id']}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the mended messages for every conv_id of `conversations`.

    `rows` has conv_id, turn, role and text; other columns are ignored. Null roles
    and texts count as one space, so such a text is blank and such a role illegal.
    Rows with equal turns follow each other by role and text; of equal rows all but
    one are duplicates. A null conv_id is a conversation too. One without rows has
    zeros, an empty audit and the digest of the empty string.
    """
    messages = numbered(rows)
    audited = stored(audits(faults(messages)), "conversation-audits")
    digests = message_digests(mended_messages(messages, audited))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(audited, ids["id"].eqNullSafe(audited["conv_id"]), "left").select("id", *numbers, "audit")
    return found.join(digests, found["id"].eqNullSafe(digests["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
