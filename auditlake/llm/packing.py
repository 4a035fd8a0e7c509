"""Packing of tokenized documents into sequences of a fixed length, with as few as possible.

Pieces of one length are alike to the packer, so it works on the number of pieces per length: a
table no longer than a sequence, whatever the corpus. Each filling it finds is used for as many
sequences as the counts allow, and pieces then take their places by their rank within a length.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.texts import batch_function
from auditlake.llm.tokens import TOKEN, vocabulary_path, word_tokenizer
from auditlake.session import run_folder

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
SEARCH_STEPS = 400
RANKED_TOGETHER = 20_000

Filling = dict[int, int]


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: (doc_id, piece, start, length, ids).

    A document is the ids of its text and then ``SEPARATOR_ID``; only one longer than
    ``capacity`` is cut. A null or empty text is the separator alone. ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    path, separator = vocabulary_path(vocabulary), np.array([SEPARATOR_ID], TOKEN).tobytes()

    step = capacity * TOKEN.itemsize

    def cut(texts: list[str | None]) -> list[list[bytes]]:
        whole = [ids + separator for ids in word_tokenizer(path).encode(texts)]
        return [[ids[at : at + step] for at in range(0, len(ids), step)] for ids in whole]

    cut_text = batch_function("array<binary>", cut)
    pieces = docs.select("doc_id", F.posexplode(cut_text(docs["text"])).alias("piece", "ids"))
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN.itemsize).cast("long").alias("length"),
        "ids",
    )


def best_filling(room: int, lengths: list[int], counts: Filling, steps: int) -> Filling:
    """Pieces that leave least of ``room`` unused, found by depth-first branch and bound.

    The first branch takes the largest piece that fits each time (best fit) and is the solution
    to beat. Only fillings to which nothing more can be added are compared. A branch ends when
    the search has found one without waste or has used up its steps.
    """
    best: Filling = {}
    least = room

    def fill(left: int, top: int, taken: Filling) -> None:
        nonlocal best, least, steps
        steps -= 1
        at = bisect_right(lengths, left, 0, top)
        if not at:
            if left < least:
                best, least = dict(taken), left
            return
        while at and least and (steps > 0 or not best):
            at -= 1
            length = lengths[at]
            fits = min(counts[length], left // length)
            if left - fits * length >= least and at == 0:  # the smallest length can't close the gap
                return
            for copies in range(fits, 0, -1):
                fill(left - copies * length, at, taken | {length: copies})
                if not least or steps <= 0:
                    return

    fill(room, len(lengths), {})
    return best


def fillings(counts: Filling, capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences each is used for, until no piece is left.

    Each filling is completed around the longest piece left. The plain best-fit packing is kept
    if the search does not beat it.
    """

    def complete(steps: int) -> list[tuple[Filling, int]]:
        left, lengths, used = dict(counts), sorted(counts), []
        while lengths:
            longest = lengths[-1]
            left[longest] -= 1
            rest = best_filling(capacity - longest, lengths if left[longest] else lengths[:-1], left, steps)
            left[longest] += 1
            filling = rest | {longest: rest.get(longest, 0) + 1}
            times = min(left[length] // copies for length, copies in filling.items())
            used.append((filling, times))
            for length, copies in filling.items():
                left[length] -= copies * times
            lengths = [length for length in lengths if left[length]]
        return used

    return min((complete(steps), complete(1)), key=lambda used: sum(times for _, times in used))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``; offsets run from 0 without gaps.

    ``pieces`` needs a column ``length`` of 1 to ``capacity`` and keeps all others but ones of
    the names above, which are replaced. Repeated rows each get a place. An empty table gives
    an empty one.
    """
    spark, keep = pieces.sparkSession, [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    folder = run_folder(spark, "packing")
    pieces.select(F.struct(*keep).alias("kept"), F.col("length").alias("size")).write.parquet(folder)
    stored = spark.read.parquet(folder)

    counts = {row["size"]: row["count"] for row in stored.groupBy("size").count().collect()}
    slots = _slots(fillings(counts, capacity))

    groups = F.element_at(F.lit(slots.groups), F.col("size").cast("int")) if counts else F.lit(1)
    dealt = stored.withColumn("part", F.pmod(F.xxhash64("kept"), groups))
    same = Window.partitionBy("size", "part")
    parts = dealt.groupBy("size", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")
    ranked = dealt.join(parts.select("size", "part", before.alias("before")), ["size", "part"]).select(
        "kept", "size", (F.col("before") + F.row_number().over(same.orderBy("kept")) - 1).alias("rank")
    )
    place = F.arrow_udf(slots.place, returnType="sequence_id long, offset long").asNondeterministic()
    return ranked.select("kept.*", place("size", "rank").alias("place")).select(*keep, "place.*")


class _slots:
    """Where the piece of a given length and rank goes: one entry per filling and length."""

    def __init__(self, used: list[tuple[Filling, int]]):
        rows, taken, sequence = [], {}, 0
        for filling, times in used:
            offset = 0
            for length, copies in sorted(filling.items(), reverse=True):
                first = taken.get(length, 0)
                rows.append((length, first, copies, sequence, offset))
                taken[length] = first + copies * times
                offset += copies * length
            sequence += times
        rows.sort()
        self.columns = np.array(rows, np.int64).reshape(-1, 5).T
        self.groups = [1 + taken.get(length, 0) // RANKED_TOGETHER for length in range(1, max(taken, default=0) + 1)]

    def place(self, size: pa.Array, rank: pa.Array) -> pa.Array:
        length, first, copies, sequence, offset = self.columns
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        # Ranks are below 2^48, so one sorted key finds both the length and its slot.
        at = np.searchsorted((length << 48) + first, (size.astype(np.int64) << 48) + rank, side="right") - 1
        within = rank - first[at]
        places = sequence[at] + within // copies[at], offset[at] + within % copies[at] * size
        return pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in places], ["sequence_id", "offset"])
