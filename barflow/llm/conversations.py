"""Repair of the turn structure of damaged conversations.

A well-formed conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that lead there
are found by divide and conquer in linear space: the costs of reaching each of four
states from the front and from the back meet in the middle, the best crossing is
taken, and both halves are solved alike. The four states say what the last turn
was: none, system, user or assistant.

The edits are K, keep a turn; R, give it the role due here, user or assistant; D,
delete it; I, insert an empty turn with the role due here. Of equally cheap repairs
the one whose letters come first in the alphabet is taken. Inserted turns belong to
the turn after them. The letters that lead to different states then never begin one
another, so that the order of their first parts decides, and states can carry a
rank instead of their letters.

Long conversations are cut into segments. Each segment's costs between all states
are computed on their own; only these meet in one place, to choose the states at
the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from barflow.sources.storage import cut_lineage

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The state after a turn with the role that is due: user, or assistant after user.
DUE = (2, 2, 3, 2)
#: The states from which a turn with this initial may follow.
FOLLOWS = {"s": (0,), "u": (0, 1, 3), "a": (2,)}
#: Each turn is one letter: its role's initial (o: any other), in upper case if its
#: text breaks off, or a digit in the same order if it must go.
LETTERS = "suaoSUAO0123"
#: Cost and letters from each state to a proper end.
CLOSING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
NOWHERE = 10**12


def _steps(letter: str) -> tuple[tuple[int, int, int, str], ...]:
    """From, to, cost and edits of the best ways to pass one turn."""
    kind, initial = divmod(LETTERS.index(letter), 4)
    extra, best = TRUNCATED if kind == 1 else 0, {}
    for start in range(4):
        at, paid, edits = start, 0, ""
        for _ in range(3):
            ways = [(at, paid + DELETE, edits + "D")]
            if kind < 2:
                ways.append((DUE[at], paid + RELABEL + extra, edits + "R"))
                if at in FOLLOWS.get("suao"[initial], ()):
                    ways.append((initial + 1, paid + extra, edits + "K"))
            for end, cost, word in ways:
                best[start, end] = min(best.get((start, end), (NOWHERE, "")), (cost, word))
            at, paid, edits = DUE[at], paid + INSERT, edits + "I"
    return tuple((a, b, *way) for (a, b), way in best.items())


STEPS = {letter: _steps(letter) for letter in LETTERS}


def forward(letters: str, start: int) -> list[tuple[int, int]]:
    """Cost of reaching each state after all turns, and the states' order by the
    edits that lead there."""
    reached = {start: (0, 0)}
    for letter in letters:
        found = {}
        for a, b, cost, word in STEPS[letter]:
            if a in reached:
                way = (reached[a][0] + cost, reached[a][1], word)
                if b not in found or way < found[b]:
                    found[b] = way
        order = sorted(found, key=lambda b: found[b][1:])
        reached = {b: (found[b][0], rank) for rank, b in enumerate(order)}
    return [reached.get(state, (NOWHERE, 0)) for state in range(4)]


def backward(letters: str, end: int) -> list[int]:
    """Cost from each state before all turns to the state ``end`` after them."""
    left = [NOWHERE] * 4
    left[end] = 0
    for letter in reversed(letters):
        before = [NOWHERE] * 4
        for a, b, cost, _ in STEPS[letter]:
            before[a] = min(before[a], cost + left[b])
        left = before
    return left


def edits_between(letters: str, start: int, end: int) -> str:
    """The edits that lead from one state to another over all turns."""
    if len(letters) < 2:
        return next((word for a, b, _, word in STEPS[letters] if (a, b) == (start, end)), "") if letters else ""
    half = len(letters) // 2
    ahead, behind = forward(letters[:half], start), backward(letters[half:], end)
    crossing = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return edits_between(letters[:half], start, crossing) + edits_between(letters[half:], crossing, end)


def choose_states(segments: list[list[int]]) -> tuple[int, list[int]]:
    """Total cost, and the state before each segment and after the last, from each
    segment's costs and ranks between all states."""
    reached, back = {0: (0, 0)}, []
    for table in segments:
        found = {}
        for a, (paid, rank) in reached.items():
            for b in range(4):
                cost, order = table[8 * a + 2 * b : 8 * a + 2 * b + 2]
                if cost < NOWHERE:
                    found[b] = min(found.get(b, (NOWHERE, 0, 0, 0)), (paid + cost, rank, order, a))
        back.append({b: way[3] for b, way in found.items()})
        order = sorted(found, key=lambda b: found[b][1:3])
        reached = {b: (found[b][0], rank) for rank, b in enumerate(order)}
    state = min(reached, key=lambda s: (reached[s][0] + CLOSING[s][0], reached[s][1]))
    cost, path = reached[state][0] + CLOSING[state][0], [state]
    for step in reversed(back):
        path.append(step[path[-1]])
    return cost, path[::-1]


@F.arrow_udf(ArrayType(LongType()))
def _tables(letters: pa.Array) -> pa.Array:
    """Costs and ranks between all states; the same turns are worked out once."""
    seen = letters.dictionary_encode()
    found = [[x for start in range(4) for pair in forward(text, start) for x in pair] for text in seen.dictionary.to_pylist()]
    return pa.array(found, pa.list_(pa.int64())).take(seen.indices)


@F.arrow_udf(StructType().add("cost", LongType()).add("states", ArrayType(IntegerType())))
def _states(tables: pa.Array) -> pa.Array:
    known = lru_cache(10000)(lambda key: choose_states([list(x) for x in key]))
    found = [known(tuple(map(tuple, x))) for x in tables.to_pylist()]
    kind = pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))])
    return pa.array([{"cost": cost, "states": path} for cost, path in found], kind)


@F.arrow_udf(StringType())
def _edits(letters: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    known = lru_cache(10000)(edits_between)
    return pa.array([known(*x) for x in zip(letters.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)], pa.string())


def _letter(text: Column, initial: Column, repeated: Column) -> tuple[Column, Column]:
    """The fault of each turn (0: none) and its letter."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, 1).when(repeated, 2).when(~whole, 3).otherwise(0)
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), initial), F.lit(0)), F.lit(4))
    role = F.when(initial == "", 4).otherwise(role)
    return fault, F.substring(F.lit(LETTERS), role + F.when(fault == 3, 4).when(fault > 0, 8).otherwise(0), F.lit(1))


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, row``: all turns in order, written once.

    Turns are ordered by number, NULL first, then by role and by the first hundred
    characters of their text; a hash tells the rest apart. NULL roles and texts
    become one space. A long conversation spreads over many partitions, and ``row``
    grows over all of them.
    """
    filled = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumns({"__head": F.left("text", F.lit(100)), "__hash": F.xxhash64("text"), "__copy": F.monotonically_increasing_id()})
    keys = ["conv_id", F.asc_nulls_first("turn"), "role", "__head", "__hash", "__copy"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = filled.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return cut_lineage(in_order.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row")))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each
    conversation of ``order_turns``.

    ``audit`` holds the letters of the edits in order. Blank turns and turns that
    repeat an earlier one's role and text must go, turns that do not end in a full
    stop, question or exclamation mark cost more to keep; each turn counts under its
    first fault. ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles may not follow each other. Rows with a NULL id are one conversation.
    Repeated turns are told by a 64-bit hash.
    """
    turns = ordered.withColumn("key", F.xxhash64("role", "text"))
    again = turns.groupBy(F.col("conv_id").alias("c"), F.col("key").alias("k")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("key") == F.col("k"))
    fault, letter = _letter(F.col("text"), F.left("role", F.lit(1)), F.lit(False))
    # Texts stay behind: what the join needs of them is a fault and a letter.
    marked = turns.select("conv_id", "turn", "row", "key", fault.alias("own"), letter.alias("letter"))
    repeated = F.coalesce(F.col("row") > F.col("first"), F.lit(False)) & (F.col("own") != 1)
    gone = F.translate("letter", LETTERS[:8], LETTERS[8:] * 2)
    marked = marked.join(again, same, "left").select(
        "conv_id", "turn", "row", F.when(repeated, 2).otherwise(F.col("own")).alias("fault"), F.when(repeated, gone).otherwise(F.col("letter")).alias("letter")
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("row", "letter"))), lambda x: x["letter"])
    segments = marked.groupBy("conv_id", F.shiftright("row", 33).alias("part")).agg(
        F.array_join(in_order, "").alias("letters"), *[F.count_if(F.col("fault") == i).alias(f"f{i}") for i in (1, 2, 3)]
    )
    segments = cut_lineage(segments.withColumn("table", _tables(F.col("letters"))))

    roles = F.translate("letters", LETTERS, "suao" * 3)
    odd = F.length("roles") - 1 - F.size(F.regexp_extract_all("roles", F.lit("(?=su|ua|au)."), F.lit(0)))
    listed = segments.withColumn("roles", roles).withColumn("odd", odd).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "table", F.left("roles", F.lit(1)).alias("head"), F.right("roles", F.lit(1)).alias("tail")))).alias("of"),
        F.sum("odd").alias("odd"), *[F.sum(f"f{i}").alias(f"f{i}") for i in (1, 2, 3)],
    )
    between = F.zip_with(F.slice("of", 1, F.size("of") - 1), F.slice("of", 2, F.size("of")), lambda x, y: F.concat(x["tail"], y["head"]))
    odd_between = F.size(F.filter(between, lambda x: ~x.isin("su", "ua", "au")))
    solved = cut_lineage(
        listed.withColumn("path", _states(F.col("of.table"))).select(
            "conv_id", "f1", "f2", "f3", (F.col("odd") + odd_between).alias("illegal"), F.col("path.cost").alias("cost"), F.col("path.states").alias("states"), F.col("of.part").alias("parts")
        )
    )
    cuts = solved.select(F.col("conv_id").alias("c"), F.posexplode("parts").alias("i", "p"), "states").select(
        "c", "p", F.get("states", F.col("i")).alias("start"), F.get("states", F.col("i") + 1).alias("end")
    )
    here = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))
    pieces = segments.join(cuts, here).select("conv_id", "part", _edits(F.col("letters"), F.col("start"), F.col("end")).alias("piece"))
    audits = pieces.groupBy(F.col("conv_id").alias("c")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "piece"))), lambda x: x["piece"]), "").alias("audit"))
    numbers = turns.groupBy(F.col("conv_id").alias("g")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    last = F.element_at("states", -1)
    closing = F.element_at(F.array(*[F.lit(word) for _, word in CLOSING]), last + 1)
    return (
        solved.join(audits, F.col("conv_id").eqNullSafe(F.col("c"))).join(numbers, F.col("conv_id").eqNullSafe(F.col("g")))
        .select(
            "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), F.col("f1").alias("blank"), F.col("f2").alias("duplicate"), F.col("f3").alias("truncated"),
            F.col("illegal").cast("long").alias("illegal"), "cost", F.concat("audit", closing).alias("audit"),
        )
    )


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to its turns, which follow them in order."""
    due = (None, None, "user", "assistant")
    plan, at, state, place, conv = "", 0, 0, 0, None

    def inserted():
        nonlocal at, state, place
        while plan[at : at + 1] == "I":
            at, state = at + 1, DUE[state]
            yield conv, place, due[state], ""
            place += 1

    def passed(columns):
        nonlocal plan, at, state, place, conv
        for conv_id, role, text, audit in zip(*columns, strict=True):
            if audit is not None:
                yield from inserted()  # what the last conversation still lacks
                plan, at, state, place, conv = audit, 0, 0, 0, conv_id
                continue
            yield from inserted()
            edit, at = plan[at], at + 1
            if edit == "D":
                continue
            state = DUE[state] if edit == "R" else "sua".index(role[0]) + 1
            yield conv, place, due[state] if edit == "R" else role, text
            place += 1

    def table(rows, kind):
        conv_ids, places, roles, texts = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(conv_ids, kind), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
            ["conv_id", "place", "role", "text"],
        )

    kind = None
    for batch in batches:
        kind = batch.column("conv_id").type
        yield table(list(passed([batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")])), kind)
    if kind is not None:
        yield table(list(inserted()), kind)


def repair_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of the repaired conversations.

    ``ordered`` comes from ``order_turns`` and ``plans`` from ``plan_repairs``. Each
    conversation lies in one partition, in order. Its turns stream through, so that
    its length is not bounded by memory but for one letter per edit.
    """
    turns = ordered.select("conv_id", "row", "role", "text", F.lit(None).cast("string").alias("audit"))
    plan = plans.select("conv_id", F.lit(-1).cast("long").alias("row"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return turns.unionByName(plan).repartition("conv_id").sortWithinPartitions("conv_id", "row").mapInArrow(_edit, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")], strict=True):
            if place == 0:
                if state is not None:
                    done.append((conv, state.hexdigest()))
                conv, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        kind = batch.column("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of ``repair_turns``, to compare
    repaired conversations without moving them. Those without turns are absent."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digest, f"conv_id {kind}, sha256 string")


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` of a table of turns, with ``repaired_sha256``."""
    ordered = order_turns(turns)
    plans = cut_lineage(plan_repairs(ordered))
    digests = digest_turns(repair_turns(ordered, plans)).withColumnRenamed("conv_id", "c")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )
