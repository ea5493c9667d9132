"""Cheapest repairs of damaged conversations, by Knuth's lightest-derivation agenda.

A repaired conversation is empty, or has an optional system turn and then alternating user and assistant turns,
the last one an assistant's. A derivation item says that the turns up to a place are repaired and which role came
last. Each edit derives an item from another one:

===========  ====  ==================================================================
K keep       0     the role must fit
R re-role    2     to user or assistant, whichever fits
D delete     3     the only way past blank and repeated turns
I insert     2     an empty user or assistant turn, whichever fits
===========  ====  ==================================================================

Truncated turns that stay cost 1 more. Items are weighted by (cost, audit), the audit being the edits' letters, and
every deduction gives a greater weight than that of its premise. So the lightest item on the agenda is final when it
is popped, and the goal's weight holds the cheapest repair, of equally cheap ones the one whose audit comes first.

Turns are sorted across the cluster, so that one long conversation is spread over many tasks. Each task derives, for
its piece of a conversation, the lightest way from every role to every other; a second agenda joins the pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fimforge.llm.grouped_rows import grouped_rows, joined_digests, record_batches
from fimforge.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK_TURNS = 256

# What came last: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
FOLLOWING = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
FINISHING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
GOOD_PAIRS = ("su", "ua", "au")

WAY = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
PIECE = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("ways", pa.list_(WAY)), ("first", pa.string()),
                   ("last", pa.string()), ("illegal", pa.int64())])
PIECE_SCHEMA = ("conv_id long, piece long, ways array<struct<start: long, end: long, cost: long, audit: string>>, "
                "first string, last string, illegal long")
PLAN = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
PLAN_SCHEMA = "conv_id long, illegal long, cost long, audit string"
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                      ("text", pa.string())])
REPAIRED_SCHEMA = "conv_id long, place long, edit string, role string, text string"


def _digest() -> Column:
    return F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)


def _texts(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def turn_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, digest, fault)``: the first of blank, duplicate, truncated that holds, or null.

    A turn is blank if it has only white space, a duplicate if role and text occurred earlier in the conversation,
    and truncated if its last other character ends no sentence.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    faults = _texts(turns).select("conv_id", "turn", "role", _digest().alias("digest"), (body == "").alias("blank"),
                                  (~F.right(body, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    return faults.select("conv_id", "turn", "role", "digest", F.when(F.col("blank"), "blank").when(earlier, "duplicate")
                         .when(F.col("truncated"), "truncated").alias("fault"))


def _lightest(seeds: dict[int, tuple[int, int]], turns: list[tuple[str, str | None]]) -> dict[int, tuple[int, int, str]]:
    """Cost, seed's rank and audit of the lightest way to each role after all turns.

    No way ends in an insertion: insertions belong to the turn that follows. So of two ways past the same turns none
    is the beginning of the other, and ranks of what came before can stand for the audits themselves.
    """
    agenda = [(cost, rank, "", 0, last) for last, (cost, rank) in seeds.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, int]] = set()
    ends: dict[int, tuple[int, int, str]] = {}
    while agenda:
        cost, rank, audit, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns):
            ends[last] = cost, rank, audit
            continue
        initial, fault = turns[at]
        heapq.heappush(agenda, (cost + INSERT_COST, rank, audit + "I", at, FOLLOWING[last]))
        heapq.heappush(agenda, (cost + DELETE_COST, rank, audit + "D", at + 1, last))
        if fault in (None, "truncated"):
            cost += TRUNCATED_COST if fault else 0
            heapq.heappush(agenda, (cost + REROLE_COST, rank, audit + "R", at + 1, FOLLOWING[last]))
            if (last, initial) in FITTING:
                heapq.heappush(agenda, (cost, rank, audit + "K", at + 1, FITTING[last, initial]))
    return ends


def _ways(start: int, blocks: list[list[tuple[str, str | None]]]) -> Iterator[tuple[int, int, int, str]]:
    """The lightest ways from one role through a piece, block by block, so that the agenda stays small."""
    best: dict[int, tuple[int, int]] = {start: (0, 0)}
    audits: dict[int, list[str]] = {0: []}
    for block in blocks:
        ends = _lightest(best, block)
        order = sorted(ends, key=lambda last: ends[last][1:])
        audits = {rank: [*audits[ends[last][1]], ends[last][2]] for rank, last in enumerate(order)}
        best = {last: (ends[last][0], rank) for rank, last in enumerate(order)}
    for last, (cost, rank) in best.items():
        yield start, last, cost, "".join(audits[rank])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in a sorted partition; only the partition's first may have begun earlier."""
    part = TaskContext.get().partitionId()

    def rows() -> Iterator[tuple]:
        for count, ((conv_id,), turns) in enumerate(grouped_rows(batches)):
            blocks: list[list[tuple[str, str | None]]] = [[]]
            illegal, before = 0, None
            for _, role, fault in turns:
                initial = role[:1]
                illegal += before is not None and before + initial not in GOOD_PAIRS
                before = initial
                if len(blocks[-1]) == BLOCK_TURNS:
                    blocks.append([])
                blocks[-1].append((initial, fault))
            ways = [dict(zip(("start", "end", "cost", "audit"), way))
                    for start in (range(4) if count == 0 else [START]) for way in _ways(start, blocks)]
            yield conv_id, part, ways, blocks[0][0][0], before, illegal
    return record_batches(rows(), PIECE)


def _goal(pieces: Iterable[list[dict]]) -> tuple[int, str]:
    """The lightest way through all pieces to a well-formed end."""
    pieces = list(pieces)
    agenda = [(0, "", 0, START)]
    final: set[tuple[int, int]] = set()
    while True:
        cost, audit, at, last = heapq.heappop(agenda)
        if at > len(pieces):
            return cost, audit
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(pieces):
            rest = FINISHING[last]
            heapq.heappush(agenda, (cost + INSERT_COST * len(rest), audit + rest, at + 1, last))
            continue
        for way in pieces[at]:
            if way["start"] == last:
                heapq.heappush(agenda, (cost + way["cost"], audit + way["audit"], at + 1, way["end"]))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (conv_id,), pieces in grouped_rows(batches):
            ways, illegal, before = [], 0, None
            for _, _, own, first, last, inside in pieces:
                illegal += inside + (before is not None and before + first not in GOOD_PAIRS)
                before = last
                ways.append(own)
            yield conv_id, illegal, *_goal(ways)
    return record_batches(rows(), PLAN)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults and the cheapest repair.

    ``turns(conv_id, turn, role, text)`` are taken by turn, null first; ties are ordered by role and text digest. Null
    roles and texts read as empty; other columns are ignored. ``gaps`` counts the turn numbers missing between the
    smallest and the greatest, ``illegal`` the neighbours whose roles must not follow each other. Conversations that
    only ``conversations(conv_id)`` names have no turn: they get zeros and an empty audit.
    """
    faults = staged(turn_faults(turns), "turn-faults")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    pieces = (faults.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .select("conv_id", "role", "fault").mapInArrow(_pieces, PIECE_SCHEMA))
    plans = (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_planned, PLAN_SCHEMA))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    found = counts.join(plans, "conv_id")
    if conversations is not None:
        found = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(found, "conv_id", "left")
    return found.fillna(0).fillna("", ["audit"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each conversation's audit, which comes before its turns."""
    def rows() -> Iterator[tuple]:
        for (conv_id,), members in grouped_rows(batches):
            last = START
            for place, edit in enumerate(next(members)[2]):
                role, text = ("", "") if edit == "I" else next(members)[1:]
                if edit in "RI":
                    last = FOLLOWING[last]
                    role = "user" if last == USER else "assistant"
                elif edit == "K":
                    last = FITTING[last, role[:1]]
                if edit != "D":
                    yield conv_id, place, edit, role, text
    return record_batches(rows(), REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, role, text)``: the turns of the repaired conversations, in order of ``place``."""
    texts = _texts(turns).withColumn("kind", F.lit(1)).withColumn("digest", _digest())
    audits = plans.where("audit <> ''").selectExpr("conv_id", "CAST(NULL AS BIGINT) AS turn", "'' AS role", "audit AS text",
                                                   "0 AS kind", "'' AS digest")
    return (texts.unionByName(audits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "role", "text").mapInArrow(_repaired, REPAIRED_SCHEMA))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the repaired conversations: ``role:text`` of every turn, joined by line feeds."""
    return joined_digests(repaired.withColumn("line", F.concat("role", F.lit(":"), "text")), ["conv_id"], ["place"],
                          "line", "\n")
