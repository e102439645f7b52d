"""Repair of conversations whose turns are out of shape, by lightest derivations.

A well-formed conversation has an optional system turn, then user and assistant turns in alternation, the last one an
assistant's.  The cheapest way there is a derivation problem: an item (row, state) says that the rows so far are
repaired and what may follow, and every edit derives one item from another at a cost.  Knuth's algorithm keeps the
derivations on an agenda and takes them in order of (cost, audit), the audit being the edits' initials.  An edit never
makes either smaller, so the first derivation of an item to leave the agenda is its lightest, and the search ends when
the goals have left it.

Conversations are cut into chunks of 1024 rows.  A chunk's derivations from each state to each state don't depend on
the rest, and those of consecutive chunks combine to derivations of the whole.  So a conversation of any length spreads
over many tasks, and only a small table per chunk meets in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import number_in_order, stage, use_small_batches

CHUNK_ROWS = 1024
RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# States: no turn yet, behind the system turn, behind a user turn, behind an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn that can be inserted, or that a row can become, in each state.
EXPECTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
# Turns that are missing at the end.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
NAMES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
FAULTS = ["", "truncated", "blank", "duplicate"]
# One mark per row stands for the initial of its role (s, u, a or another) and its fault.
MARKS = [chr(65 + i) for i in range(16)]
INITIALS = {mark: "sua?"[i % 4] for i, mark in enumerate(MARKS)}
LEGAL_PAIRS = {"su", "ua", "au"}


@lru_cache(1 << 16)
def lightest_repairs(marks: str, start: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the lightest repair of some rows from state ``start`` to each state that it can reach.

    Turns are inserted in front of a row only, so no insertion belongs to two chunks.
    """
    agenda, done, goals = [(0, "", 0, start)], set(), {}
    while agenda and len(goals) < 4:
        cost, audit, row, state = heappop(agenda)
        if (row, state) in done:
            continue
        done.add((row, state))
        if row == len(marks):
            goals[state] = (cost, audit)
            continue
        fault = FAULTS[(ord(marks[row]) - 65) // 4]
        heappush(agenda, (cost + DELETE_COST, audit + "D", row + 1, state))
        heappush(agenda, (cost + INSERT_COST, audit + "I", row, FOLLOWS[state, EXPECTED[state]]))
        if fault in ("", "truncated"):
            extra = TRUNCATED_COST if fault else 0
            kept = FOLLOWS.get((state, INITIALS[marks[row]]))
            if kept is not None:
                heappush(agenda, (cost + extra, audit + "K", row + 1, kept))
            heappush(agenda, (cost + extra + RETYPE_COST, audit + "R", row + 1, FOLLOWS[state, EXPECTED[state]]))
    return goals


class Chain:
    """Lightest repairs of a conversation whose chunks come one by one."""

    def __init__(self):
        # By state: cost, place in the order of audits, and the audit's chunks, the last one first.
        self.best = {START: (0, 0, None)}
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "turns"], 0)
        self.last_initial = self.first_turn = self.last_turn = None

    def add(self, repairs: list[dict], counts: dict) -> None:
        """Combine with the repairs of the next chunk and add up its counts."""
        best = {}
        for repair in repairs:
            if repair["start"] in self.best:
                cost, place, chunks = self.best[repair["start"]]
                entry = (cost + repair["cost"], place, repair["audit"], chunks)
                if repair["end"] not in best or entry[:3] < best[repair["end"]][:3]:
                    best[repair["end"]] = entry
        # Audits of the same rows are never the start of one another, so their order holds however they go on.
        order = sorted(best, key=lambda state: best[state][1:3])
        self.best = {state: (best[state][0], order.index(state), (best[state][2], best[state][3])) for state in best}
        for name in FAULTS[1:] + ["illegal"]:
            self.counts[name] += counts[name]
        first, last = counts["ends"]
        if self.last_initial and self.last_initial + first not in LEGAL_PAIRS:
            self.counts["illegal"] += 1
        self.last_initial = last
        if counts["first_turn"] is not None:
            self.counts["turns"] += counts["turns"] - (counts["first_turn"] == self.last_turn)
            self.first_turn = counts["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = counts["last_turn"]

    def report(self) -> dict:
        """The counts, and cost and audit of the lightest repair of all."""
        cost, _, state = min((cost + INSERT_COST * MISSING[state], place, state) for state, (cost, place, _) in self.best.items())
        chunks, node = ["I" * MISSING[state]], self.best[state][2]
        while node:
            chunks.append(node[0])
            node = node[1]
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.counts["turns"]
        return self.counts | {"gaps": gaps, "cost": cost, "audit": "".join(reversed(chunks))}


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, and row_hash, by which rows with the same turn and role are ordered."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("row_hash", F.md5(F.concat("role", F.lit(":"), "text")))


def _marks(turns: DataFrame) -> DataFrame:
    """conv_id, rank, turn and mark of every row."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", 2).when(last.isin(".", "!", "?"), 0).otherwise(1)
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    light = turns.select("conv_id", "turn", "role", "row_hash", fault.alias("fault"), kind.alias("kind"))
    rows = number_in_order(stage(light, "turn-faults"), "conv_id", ["turn", "role", "row_hash"])
    repeated = rows.groupBy(F.col("conv_id").alias("c"), F.col("row_hash").alias("h")).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("row_hash") == F.col("h"))
    rows = rows.join(repeated.where("n > 1"), same, "left")
    fault = F.when((F.col("fault") != 2) & (F.col("rank") > F.col("first")), 3).otherwise(F.col("fault"))
    return rows.select("conv_id", "rank", "turn", F.char(65 + 4 * fault + F.col("kind")).alias("mark"))


def _chunk_repairs(chunks: DataFrame) -> DataFrame:
    """The lightest repairs of every chunk between all states, and its counts."""
    import pyarrow as pa

    repair = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                starts = range(4) if chunk else [START]
                derived = ((s, t, goal) for s in starts for t, goal in lightest_repairs(marks, s).items())
                found.append([{"start": s, "end": t, "cost": cost, "audit": audit} for s, t, (cost, audit) in derived])
            yield batch.append_column("repairs", pa.array(found, pa.list_(repair)))

    return chunks.mapInArrow(derive, _ddl(chunks) + ", repairs array<struct<start: int, end: int, cost: long, audit: string>>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def repairs(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    Rows are taken by turn, nulls first, those of one turn by role and a hash of their text.  Returns conv_id; gaps
    (turn numbers left out between the first and the last one); blank, duplicate (an earlier row has the same role and
    text) and truncated (the last character isn't ``.``, ``!`` or ``?``) rows, each by its first fault; illegal (pairs
    of neighbours whose roles don't follow each other); cost and audit, with one letter per edit: K keep, R give the
    other role, D delete, I insert a turn without text.  Blank and duplicate rows are always deleted.  Roles are told by
    their initials.  Null roles and texts count as empty, a null conv_id as one conversation.
    """
    import pyarrow as pa

    marks = _marks(_turns(conversations)).withColumn("chunk", F.expr(f"rank div {int(chunk_rows)}"))
    rows = F.array_sort(F.collect_list(F.struct("rank", "mark", "turn")))
    chunks = marks.groupBy("conv_id", "chunk").agg(rows.alias("rows")).select(
        "conv_id", "chunk", F.array_join("rows.mark", "").alias("marks"),
        F.size(F.array_distinct(F.array_compact("rows.turn"))).alias("turns"),
        F.array_min("rows.turn").alias("first_turn"), F.array_max("rows.turn").alias("last_turn"),
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, current, kept = None, None, None

        def output(done: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array([conv for conv, _ in done], kept)]
            columns += [pa.array([r[n] for _, r in done], pa.string() if n == "audit" else pa.int64()) for n in names]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", *names])

        for batch in batches:
            kept, done = batch.schema.field(0).type, []
            for row in batch.to_pylist():
                if chain is None or row["conv_id"] != current:
                    if chain:
                        done.append((current, chain.report()))
                    chain, current = Chain(), row["conv_id"]
                marks = row["marks"]
                faults = [FAULTS[(ord(mark) - 65) // 4] for mark in marks]
                initials = [INITIALS[mark] for mark in marks]
                row |= {name: faults.count(name) for name in FAULTS[1:]} | {"ends": (initials[0], initials[-1])}
                row["illegal"] = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False))
                chain.add(row["repairs"], row)
            yield output(done)
        if chain:
            yield output([(current, chain.report())])

    ordered = _chunk_repairs(chunks).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return ordered.mapInArrow(combine, f"conv_id {id_type}, " + ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names))


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of all conversations with their ``repairs`` applied: conv_id, place (from 0), role and text.

    A conversation's turns lie in one partition, in order.  They pass through it as a stream, never all at once.
    """
    import pyarrow as pa

    use_small_batches(conversations.sparkSession)
    plans = found.select("conv_id", F.col("audit").alias("text")).withColumn("is_turn", F.lit(False))
    rows = _turns(conversations).withColumn("is_turn", F.lit(True)).unionByName(plans, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "row_hash")
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for batch in batches:
            turns = []

            def add(conv, initial: str, role: str, text: str) -> None:
                nonlocal state, place
                turns.append((conv, place, role, text))
                state, place = FOLLOWS[state, initial], place + 1

            for conv, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if is_turn:
                    if audit[at] == "K":
                        add(conv, role[0], role, text)
                    elif audit[at] == "R":
                        add(conv, EXPECTED[state], NAMES[EXPECTED[state]], text)
                    at += 1
                else:
                    audit, at, state, place = text, 0, START, 0
                while at < len(audit) and audit[at] == "I":
                    add(conv, EXPECTED[state], NAMES[EXPECTED[state]], "")
                    at += 1
            conv, places, role, text = zip(*turns, strict=True) if turns else ((),) * 4
            columns = [pa.array(conv, batch.column(0).type), pa.array(places, pa.int64()), pa.array(role, pa.string()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "role", "text"])

    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(apply, f"conv_id {id_type}, place long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of the ``role:text`` of all ``repaired_turns`` joined by line feeds."""
    import pyarrow as pa

    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv, sha256()
                state.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()], pa.string())], names=["conv_id", "repaired_sha256"])

    return turns.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(conversations: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The ``repairs`` of all conversations with the digest of what they lead to; nothing left has the empty text's."""
    found = stage(repairs(conversations, chunk_rows), "turn-repairs")
    digests = conversation_digests(repaired_turns(conversations, found)).withColumnRenamed("conv_id", "c")
    joined = found.join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())))
