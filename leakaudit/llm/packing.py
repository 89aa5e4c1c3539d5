"""Best-fit packing of documents into fixed-length sequences, planned over a histogram of lengths.

All pieces of one length are alike for packing, so the plan places counts, not documents:
from the longest length down, pieces go to the open sequences with the least room that
still fits them. The plan has as many entries as there are different ways to fill a sequence,
however many documents there are. Each piece then takes the planned slot that has its rank
among the pieces of its length.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of, settled
from leakaudit.llm.token_ids import default_tokenizer, encoder
from leakaudit.llm.words import batches_by_size

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
_PLAN = "length long, first_rank long, slots long, first_sequence long, offset long"


def _piece_cutter(tokenizer: str, capacity: int, separator: int):
    def cut(batches):
        coder, closing = encoder(tokenizer), struct.pack("<I", separator)
        task, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches_by_size(batches, "text", 2 << 20):
            columns = [[] for _ in range(7)]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode_column(batch.column("text"))):
                ids += closing
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin : begin + 4 * capacity]
                    length = len(part) // 4
                    for column, value in zip(columns, (doc_id, piece, begin // 4, length, zlib.crc32(part), task, ranks[length])):
                        column.append(value)
                    ranks[length] += 1
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in _PIECES.split(", ")])

    return cut


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """The pieces of all documents, each with its rank among the pieces of its length in its task.

    A document is its ids and ``separator``; NULL text is empty. Only documents longer than ``capacity`` are cut.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return settled(texts.mapInArrow(_piece_cutter(tokenizer, capacity, separator), _PIECES), "pieces")


def plan_slots(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing over counts: (length, first rank, slots, first sequence, offset) for each run of slots.

    Slot k of a run is for the piece with rank ``first rank + k`` and lies in sequence ``first sequence + k``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    rooms: list[int] = []
    plan, sequences = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_runs:
                open_runs[room] = []
                insort(rooms, room)
            open_runs[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room]
                    rooms.pop(at)
                taken = min(left, count)
                leave(room, first + taken, count - taken)
            else:
                room = capacity
                # as many new sequences as this length needs when it fills each as far as it goes
                first, taken = sequences, -(-left // (capacity // length))
                sequences += taken
            plan.append((length, rank, taken, first, capacity - room))
            leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return plan


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR) -> DataFrame:
    """Every piece with its sequence and its place there; sequences are filled without gaps from 0."""
    pieces = cut_pieces(documents, tokenizer, capacity, separator)
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    histogram = counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()  # at most ``capacity`` rows
    plan = pieces.sparkSession.createDataFrame(plan_slots({r["length"]: r["pieces"] for r in histogram}, capacity), _PLAN)
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"])
    place = F.col("before") + F.col("rank") - F.col("first_rank")
    # The plan's size depends on ``capacity`` alone, so every task can hold it.
    return ranked.join(F.broadcast(plan), ["length"]).where((place >= 0) & (place < F.col("slots"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + place).alias("sequence_id"), "offset"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(documents_of(spark, source_dir), default_tokenizer())
