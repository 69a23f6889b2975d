"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has an optional system message and then one or more
pairs of user and assistant messages, or nothing.  Keeping a message costs
nothing, giving it another role 1, deleting it 2 and inserting an empty one 5;
keeping a truncated text costs 5 more.  Blank and repeated messages must go.

How far a conversation has come is a point of a lattice: messages consumed, and
what the last one written was.  Two searches, one from its beginning and one
from its end, settle points in order of cost until they meet; of all crossings
of the same least cost, the one whose two halves read least in ASCII wins.

Long conversations are cut into stretches of STRETCH messages, which tasks
repair on their own for every pair of states at their ends; the stretches' costs
are then joined.  So no task holds more than a stretch of edits, and texts only
stream through.

A null role or text counts as one blank.  Messages are ordered by turn, nulls
first, then by role and text.  Rows without a conversation id form one
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelens.session import scratch_path

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
STRETCH = 1_000

# What was written last: nothing yet, the system message, a user message, an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
ENDS = (NOTHING, ASSISTANT)
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# One character for each message: its role's initial, in capitals if truncated; or GONE if it must be deleted.
GONE, OTHER = "x", "o"

Point = tuple[int, int]
PICKED = "conv_id long, stretch long, cost long, audit string"
OPTIONS = "conv_id long, stretch long, begin int, end int, cost long, rank int, audit string"


@lru_cache(maxsize=None)
def moves(code: str) -> tuple[tuple[str, int, int, int], ...]:
    """(edit, cost, state before, state after) of every edit of one message."""
    found = [(DELETE, COSTS[DELETE], state, state) for state in STATES]
    if code == GONE:
        return tuple(found)
    extra, role = TRUNCATED_COST if code.isupper() else 0, code.lower()
    if role == "s":
        found.append((KEEP, extra, NOTHING, SYSTEM))
    for state, following in FOLLOWING.items():
        edit = KEEP if role == INITIALS[following] else REROLE
        found.append((edit, COSTS[edit] + extra, state, following))
    return tuple(found)


class Half:
    """One of the two searches: the settled points with their least cost and the edits that read least.

    Messages may be inserted before a message, and after the last one only in a conversation's last stretch.
    """

    def __init__(self, codes: str, start: Point, forward: bool, last: bool) -> None:
        self.codes, self.forward, self.last = codes, forward, last
        self.costs: dict[Point, int] = {start: 0}
        self.edits: dict[Point, str] = {}
        self.open = [(0, self._order(start), start)]

    def _order(self, point: Point) -> int:
        return point[0] if self.forward else -point[0]

    def steps(self, point: Point, onward: bool) -> Iterator[tuple[str, int, Point]]:
        """(edit, cost, point) of the steps from a point, or to it if not `onward`."""
        at, state = point
        if at < len(self.codes) or self.last:
            for before, after in FOLLOWING.items():
                if state == (before if onward else after):
                    yield INSERT, COSTS[INSERT], (at, after if onward else before)
        message = at if onward else at - 1
        if 0 <= message < len(self.codes):
            for edit, cost, before, after in moves(self.codes[message]):
                if state == (before if onward else after):
                    yield edit, cost, (at + 1, after) if onward else (at - 1, before)

    def reached(self) -> float:
        """Cost of the nearest point that isn't settled."""
        while self.open and self.open[0][2] in self.edits:
            heappop(self.open)
        return self.open[0][0] if self.open else inf

    def settle(self) -> Point:
        """Settle that point.  All points before it on a cheapest way are settled already, as equal costs go by place."""
        cost, _, point = heappop(self.open)
        ways = [
            self.edits[other] + edit if self.forward else edit + self.edits[other]
            for edit, price, other in self.steps(point, not self.forward)
            if other in self.edits and self.costs[other] + price == cost
        ]
        self.edits[point] = min(ways, default="")
        for _, price, other in self.steps(point, self.forward):
            if other not in self.edits and cost + price < self.costs.get(other, inf):
                self.costs[other] = cost + price
                heappush(self.open, (cost + price, self._order(other), other))
        return point


@lru_cache(maxsize=100_000)
def cheapest(codes: str, begin: int, end: int, last: bool = True) -> tuple[int, str] | None:
    """Least cost, and its edits that read least, from the state before the messages to the one after; None if there is no way."""
    ahead, back = Half(codes, (0, begin), True, last), Half(codes, (len(codes), end), False, last)
    best, audits = inf, []
    while (reached := (ahead.reached(), back.reached())) != (inf, inf) and sum(reached) <= best:
        one, other = (ahead, back) if reached[0] <= reached[1] else (back, ahead)
        point = one.settle()
        # the halves cross at this point, or on a step from it
        for edit, price, there in [("", 0, point), *one.steps(point, one.forward)]:
            if there in other.edits and (cost := one.costs[point] + price + other.costs[there]) <= best:
                if cost < best:
                    best, audits = cost, []
                first, second = (point, there) if one.forward else (there, point)
                audits.append((first, edit, second))
    if not audits:
        return None
    return int(best), min(ahead.edits[first] + edit + back.edits[second] for first, edit, second in audits)


def join_stretches(options: list[dict[Point, tuple[int, int]]]) -> list[Point]:
    """The states before and after each stretch of a conversation on its cheapest way, first stretches reading least.

    `options` has the cost and the alphabetical rank of the edits for each pair of states of a stretch.
    """
    to_go = [dict.fromkeys(ENDS, 0)]
    for stretch in reversed(options):
        costs: dict[int, float] = {}
        for (begin, end), (cost, _) in stretch.items():
            costs[begin] = min(costs.get(begin, inf), cost + to_go[-1].get(end, inf))
        to_go.append(costs)
    to_go.reverse()
    state, chosen = NOTHING, []
    for number, stretch in enumerate(options):
        ends = [(rank, end) for (begin, end), (cost, rank) in stretch.items() if begin == state and cost + to_go[number + 1].get(end, inf) == to_go[number][state]]
        chosen.append((state, min(ends)[1]))
        state = chosen[-1][1]
    return chosen


def message_faults(rows: DataFrame) -> DataFrame:
    """Messages in order, with their place, first fault and one-character code.

    `rows` have conv_id, turn, role and text.  A message is blank without a
    character other than white space, duplicate if its role and text stood
    earlier in the conversation, truncated if it doesn't end like a sentence.
    """
    filled = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    conversation = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit("blank"))
        .when(F.row_number().over(same) > 1, F.lit("duplicate"))
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.lit("truncated"))
    )
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(conversation), initial)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return (
        filled.withColumn("fault", fault)
        .withColumn("place", F.row_number().over(conversation) - 1)
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("stretch", F.floor(F.col("place") / STRETCH))
        .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    )


def stretch_edits(messages: DataFrame) -> DataFrame:
    """(conv_id, stretch, cost, audit): the cheapest edits of every stretch of every conversation."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "code")))
    codes = messages.groupBy("conv_id", "stretch").agg(F.array_join(F.transform(in_order, lambda m: m["code"]), "").alias("codes"))
    count = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    codes = codes.withColumn("stretches", count)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [min(way for end in ENDS if (way := cheapest(text, NOTHING, end))) for text in batch["codes"].to_pylist()]
            costs, audits = pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["stretch"], costs, audits], names=["conv_id", "stretch", "cost", "audit"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                last, out = row["stretch"] == row["stretches"] - 1, []
                for begin in STATES:
                    ways = sorted((way[1], end, way[0]) for end in STATES if (way := cheapest(row["codes"], begin, end, last)))
                    out += [(row["conv_id"], row["stretch"], begin, end, cost, rank, audit) for rank, (audit, end, cost) in enumerate(ways)]
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out], schema=kinds)

    def choose(group: pa.Table) -> pa.Table:
        rows = group.sort_by("stretch").to_pylist()
        options: list[dict] = [{} for _ in range(rows[-1]["stretch"] + 1)]
        for row in rows:
            options[row["stretch"]][row["begin"], row["end"]] = row["cost"], row["rank"]
        chosen = [{"chat": rows[0]["conv_id"], "part": i, "begin": b, "end": e} for i, (b, e) in enumerate(join_stretches(options))]
        return pa.Table.from_pylist(chosen, pa.schema([("chat", pa.int64()), ("part", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())]))

    names = [column.split()[0] for column in OPTIONS.split(", ")]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string()], strict=True)))
    short = codes.where("stretches = 1").mapInArrow(whole, PICKED)
    options = codes.where("stretches > 1").mapInArrow(parts, OPTIONS)
    ways = options.drop("audit").groupBy("conv_id").applyInArrow(choose, "chat long, part long, begin int, end int")
    on = options["conv_id"].eqNullSafe(ways["chat"]) & (options["stretch"] == ways["part"]) & (options["begin"] == ways["begin"]) & (options["end"] == ways["end"])
    return short.unionByName(options.join(ways, on).select("conv_id", "stretch", "cost", "audit"))


def repaired_lines(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): hash of the repaired `role:text` lines.

    A conversation's edits and messages pass through one task in order; it keeps no more than the edits of a stretch.
    """
    rows = messages.select("conv_id", "stretch", "place", "role", "text").unionByName(
        edits.select("conv_id", "stretch", F.lit(-1).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, lines, state, pending = "none", hashlib.sha256(), 0, NOTHING, iter("")

        def put(line: str) -> None:
            nonlocal lines
            digest.update((f"\n{line}" if lines else line).encode())
            lines += 1

        def insert_until_message() -> str | None:
            nonlocal state
            for edit in pending:
                if edit != INSERT:
                    return edit
                state = FOLLOWING[state]
                put(f"{ROLES[state]}:")
            return None

        done: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text")), strict=True):
                conv_id, place, role, text = row
                if conv_id != current:
                    insert_until_message()
                    done.append((current, digest.hexdigest()))
                    current, digest, lines, state, pending = conv_id, hashlib.sha256(), 0, NOTHING, iter("")
                if place < 0:
                    pending = iter(text)
                    continue
                edit = insert_until_message()
                if edit == DELETE:
                    continue
                state = SYSTEM if edit == KEEP and role[:1] == "s" else FOLLOWING[state]
                put(f"{role if edit == KEEP else ROLES[state]}:{text}")
            yield _hashes(done)
            done = []
        insert_until_message()
        yield _hashes([(current, digest.hexdigest())])

    # edits stand before the messages of their stretch
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place")
    return in_order.mapInArrow(write, "conv_id long, repaired_sha256 string")


def _hashes(done: list[tuple]) -> pa.RecordBatch:
    real = [pair for pair in done if pair[0] != "none"]
    columns = [pa.array([pair[0] for pair in real], pa.int64()), pa.array([pair[1] for pair in real], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "repaired_sha256"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turns, its faults, and the cost, edits and hash of its repair."""
    folder = scratch_path(rows.sparkSession, "conversations")
    message_faults(rows).write.parquet(f"{folder}/messages")
    messages = rows.sparkSession.read.parquet(f"{folder}/messages")
    stretch_edits(messages).write.parquet(f"{folder}/edits")
    edits = rows.sparkSession.read.schema(PICKED).parquet(f"{folder}/edits")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = messages.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count(F.when(F.col("illegal"), 1)).alias("illegal"),
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("stretch", "audit"))), lambda part: part["audit"]), "")
    repairs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), audit.alias("audit"))
    hashes = repaired_lines(messages, edits)
    of_repair, of_hash = (counts["conv_id"].eqNullSafe(other["conv_id"]) for other in (repairs, hashes))
    return counts.join(repairs, of_repair).join(hashes, of_hash).select(
        counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
