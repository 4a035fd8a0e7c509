"""Groups of texts that share most of their word shingles, found by a join on adaptive prefixes.

All shingles have one order, rare ones first. Two sets that overlap enough must then share a
shingle among the first few of each; with ``n`` more shingles on each side they must share
``n + 1``. A text whose first shingles are common, and would so meet many others, gets a longer
prefix and in return needs more shared shingles before its full set is compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.components import components, stored
from auditlake.llm.hashing import range_hashes
from auditlake.llm.texts import text_function, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COMMON = 8  # documents that a common shingle is counted in, at least
MOST_COMMON_KEPT = 1 << 20
LONGEST_NEED = 4
CHANCE_MEETINGS = 8  # other texts that share a few uncommon shingles with a text, roughly
COMPARISON_COST = 16  # postings that could be made in the time of one comparison

_SHORT = np.uint64(16)  # bits dropped from a hash where a rare mix-up only costs a comparison
FLAG_BITS = 1 << 25
SHINGLES_COUNTED_TOGETHER = 2_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a short text is one shingle, none without words.

    The words are joined by single spaces, so each shingle is a range of bytes.
    """
    text_words = words(text)
    if not text_words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(text_words).lower(), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    first, end = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(joined)]])
    span = min(SHINGLE_WORDS, len(text_words)) - 1
    first, end = first[: len(first) - span], end[span:]
    return np.unique(range_hashes(joined, first, end))


@lru_cache(maxsize=16)  # pairs come sorted by one of their texts
def _unpacked_set(packed: bytes) -> np.ndarray:
    """The shingle set of a compressed text."""
    return shingle_set(zlib.decompress(packed).decode())


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, documents): how many of some neighbouring texts hold each shingle, if more than one does."""
    held, size = [], 0

    def repeated() -> pa.RecordBatch:
        shingles, documents = np.unique(np.concatenate(held), return_counts=True)
        again = documents > 1
        counts = [pa.array(column[again].astype(np.int64)) for column in (shingles, documents)]
        return pa.RecordBatch.from_arrays(counts, ["shingle", "documents"])

    for batch in batches:
        pa.default_memory_pool().release_unused()
        for text in batch["text"]:
            held.append(shingle_set(text.as_py()) >> _SHORT)
            size += len(held[-1])
            if size >= SHINGLES_COUNTED_TOGETHER:
                yield repeated()
                held, size = [], 0
    if held:
        yield repeated()


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that many documents hold, sorted, and how often each doubles.

    They only set the order of shingles, on which no result depends. So a shingle counts where several
    of some thousand neighbouring texts hold it, as those of common ones do, and the many that stand
    in one of them alone needn't be moved. At most ``MOST_COMMON_KEPT`` of the commonest are kept, so
    that every task can have them; a level that doesn't fit is left out whole.
    """
    counts = (
        docs.select("text").mapInArrow(_repeated_shingles, "shingle long, documents long")
        .repartition("shingle")  # counted already where they were made; a second map there would only take memory
        .groupBy("shingle").agg(F.sum("documents").alias("count"))
    )
    common = stored(
        counts.where(F.col("count") >= COMMON).select("shingle", F.floor(F.log2("count")).cast("int").alias("level")),
        "common-shingles",
    )
    levels = common.groupBy("level").count().orderBy(F.desc("level")).collect()
    least, held = levels[0]["level"] + 1 if levels else 0, 0
    for row in levels:
        held += row["count"]
        if held > MOST_COMMON_KEPT:
            break
        least = row["level"]
    kept = common.where(F.col("level") >= least).orderBy("shingle").toPandas() if held else None
    if kept is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return kept["shingle"].to_numpy(np.uint64), kept["level"].to_numpy(np.int64)


def prefix(shingles: np.ndarray, common: np.ndarray, levels: np.ndarray) -> tuple[int, np.ndarray]:
    """How many prefix shingles a partner must share, and the prefix itself.

    Both grow together. Every further shingle costs a posting and is taken to halve the number
    of texts that are met by chance or in common shingles and have to be compared. The need with
    the least cost in all is chosen.
    """
    n = len(shingles)
    if not n:
        return 0, shingles
    level = np.zeros(n, np.int64)
    if len(common):
        short = shingles >> _SHORT
        at = np.minimum(np.searchsorted(common, short), len(common) - 1)
        level = np.where(common[at] == short, levels[at], 0)
    order = np.argsort(level, kind="stable")
    overlap = -(-SIMILAR_PERCENT * n // 100)
    first = order[: n - overlap + 1]
    meets = CHANCE_MEETINGS + float((2.0 ** level[first][level[first] > 0]).sum())
    needs = range(1, min(LONGEST_NEED, overlap) + 1)
    need = min(needs, key=lambda need: need + COMPARISON_COST * meets / 2**need)
    return need, shingles[order[: n - overlap + need]]


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n, need, digest, prefix) of every document; equal sets have equal digests."""
    common, levels = common_shingles(docs)

    def sign(text: str | None) -> dict:
        shingles = shingle_set(text)
        need, first = prefix(shingles, common, levels)
        digest = blake2b(shingles.tobytes(), digest_size=16).digest()
        return {"n": len(shingles), "need": need, "digest": digest, "prefix": (first >> _SHORT).astype(np.int64)}

    signed = text_function("struct<n: long, need: int, digest: binary, prefix: array<long>>", sign)(docs["text"])
    return stored(docs.select("doc_id", signed.alias("signed")).select("doc_id", "signed.*"), "signatures")


def _flags(ids: DataFrame) -> np.ndarray:
    """A bit for every given id, of a fixed number of bits; ids may share one."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FLAG_BITS))
    bits = ids.groupBy(F.shiftright(slot, 5).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FLAG_BITS}) % 32 as int))")).alias("bits")
    )
    found = bits.toPandas()
    flags = np.zeros(FLAG_BITS // 32, np.uint32)
    flags[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return flags


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough.

    Only texts of documents in pairs are moved, told by a flag. They go compressed, which takes about a third
    of the space of their shingle sets; the sets are made where two texts meet.
    """
    pairs = stored(pairs.select("a", "b"), "pairs")
    flags = _flags(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())

    def wanted(slots: pa.Array, texts: pa.Array) -> pa.Array:
        slots = slots.to_numpy(zero_copy_only=False)
        wanted = flags[slots // 32] >> (slots % 32).astype(np.uint32) & 1
        packed = [zlib.compress((texts[i].as_py() or "").encode()) if flag else None for i, flag in enumerate(wanted)]
        return pa.array(packed, pa.binary())

    def overlap_enough(left: pa.Array, right: pa.Array) -> pa.Array:
        def enough(a: bytes, b: bytes) -> bool:
            a, b = _unpacked_set(a), _unpacked_set(b)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both)

        return pa.array([enough(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.bool_())

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FLAG_BITS))
    make = F.arrow_udf(wanted, returnType="binary").asNondeterministic()
    texts = docs.select("doc_id", make(slot, "text").alias("packed")).where("packed is not null")
    texts = stored(texts, "texts-to-compare")
    left = texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("right"))
    compare = F.arrow_udf(overlap_enough, returnType="boolean").asNondeterministic()
    both = pairs.join(left, "a").join(right, "b").select("a", "b", compare("left", "right").alias("similar"))
    return stored(both.where("similar").select("a", "b").distinct(), "links")


def similar_texts(docs: DataFrame) -> DataFrame:
    """The group of each document: (doc_id, n_shingles, component_id).

    Documents are linked when their shingle sets have at least ``SIMILAR_PERCENT`` of their union
    in common; a group is what links connect, named by its smallest id. Documents without words
    stand alone. Rows that repeat an id are given one group.

    Of texts with equal sets only the first is compared. A shingle that many similar texts share
    would still make all pairs of them. So each text is first compared with one other per prefix
    shingle: the one that has it earliest in its order, with the fewest rare shingles of its own,
    which is likely what the others were copied from. Groups found that way are complete but for
    pairs across groups, which alone are compared in the second step.
    """
    docs = docs.select("doc_id", "text")
    signed = _signatures(docs)
    copies = stored(_copies(signed), "copies")
    texts = _without_copies(signed, copies)
    postings = texts.select("doc_id", F.col("n").cast("int"), "need", F.posexplode("prefix").alias("place", "shingle"))
    postings = postings.select("shingle", "place", "doc_id", "n", "need")  # what differs most side by side compresses best
    shared = stored(_with_leads(postings), "shared-shingles")
    met = shared.select(_posting().alias("one"), F.col("lead").alias("two")).where("one.doc_id != two.doc_id")
    first = stored(_worth_comparing(met), "first-pairs")
    links = _similar(first, docs).union(copies.select("a", "b"))
    groups = components(links)

    grouped = shared.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "shingle", _posting().alias("posting"), F.coalesce("component", "doc_id").alias("grp")
    )
    mixed = grouped.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high")
    open_ = stored(grouped.join(mixed.select("shingle"), "shingle"), "open-shingles")
    low, high = (open_.select("shingle", F.col("posting").alias(side), F.col("grp").alias(f"grp_{side}")) for side in ("one", "two"))
    across = _worth_comparing(low.join(high, "shingle").where("grp_one < grp_two"))
    more = _similar(across.join(first, ["a", "b"], "left_anti"), docs)
    groups = components(links.union(more))
    return signed.select("doc_id", F.col("n").alias("n_shingles")).join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _copies(signed: DataFrame) -> DataFrame:
    """(digest, a, b): each document b whose set equals that of an earlier document a."""
    sets = signed.where("n > 0").select("digest", F.col("doc_id").alias("b"))
    first = sets.groupBy("digest").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    return sets.join(first, "digest").where("a < b").select("digest", "a", "b")


def _without_copies(signed: DataFrame, copies: DataFrame) -> DataFrame:
    """The signatures of all documents but copies. Only those that a flag tells may be copies are moved to find out."""
    again = copies.select(F.col("b").alias("doc_id"), "digest")
    flags = _flags(again)

    def flagged(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy(zero_copy_only=False)
        return pa.array((flags[slots // 32] >> (slots % 32).astype(np.uint32) & 1).astype(bool))

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FLAG_BITS))
    told = signed.select("*", F.arrow_udf(flagged, returnType="boolean").asNondeterministic()(slot).alias("flagged"))
    alone, unsure = told.where("not flagged").drop("flagged"), told.where("flagged").drop("flagged")
    return alone.unionByName(unsure.join(again, ["doc_id", "digest"], "left_anti"))


def _posting() -> Column:
    return F.struct("doc_id", "n", "need", "place")


def _with_leads(postings: DataFrame) -> DataFrame:
    """The postings of shingles that two or more have, each with its shingle's lead: the earliest posting.

    Postings are moved once for this. Those of one shingle are read in order, from disk where they are many.
    """
    in_order = Window.partitionBy("shingle").orderBy(F.col("place") / F.col("n"), "doc_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    neighbour = F.coalesce(F.lag("doc_id").over(in_order), F.lead("doc_id").over(in_order))
    moved = postings.repartition("shingle")  # before the columns that the order needs are made, so as to move less
    led = moved.select("*", F.first(_posting()).over(so_far).alias("lead"), neighbour.alias("neighbour"))
    return led.where("neighbour is not null").drop("neighbour")


def _worth_comparing(meetings: DataFrame) -> DataFrame:
    """Pairs (a, b), smaller id first, that share enough of their prefixes to be similar.

    ``meetings`` holds the postings ``one`` and ``two`` of a shingle that two texts share. All shingles
    have one order, so what two texts share from a shingle on is no more than what either has left.
    Similar texts therefore have their first shared shingle early in both, and the next ones hardly
    later; shingles shared further back, as by texts with much of their own around a common part,
    don't count.
    """
    left = F.least(F.expr("one.n - one.place"), F.expr("two.n - two.place"))
    need = F.least("one.need", "two.need")

    def reaches(overlap: Column) -> Column:
        return (100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * F.expr("one.n + two.n")

    counted = meetings.where(reaches(left + need - 1)).select(
        F.least("one.doc_id", "two.doc_id").alias("a"),
        F.greatest("one.doc_id", "two.doc_id").alias("b"),
        need.alias("need"),
        reaches(left).alias("early"),
    )
    pairs = counted.groupBy("a", "b").agg(F.count("*").alias("common"), F.min("need").alias("need"), F.max("early").alias("early"))
    return pairs.where("early and common >= need").select("a", "b")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones: that of the smallest id; same columns.

    Documents without words all stay. Of rows that repeat an id, one stays.
    """
    kept = similar_texts(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("kept_id")).join(kept, "kept_id", "left_semi")
    return rows.dropDuplicates(["kept_id"]).select("doc.*")
