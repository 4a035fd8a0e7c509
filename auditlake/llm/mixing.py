"""Mixing of sources to target weights, with documents that may belong to several sources.

Documents with the same sources are alike to the solver, so the driver sees one row per set of
sources. It routes words from these sets to the sources' targets as a flow of least cost, where
each further repetition of a document costs more. Spark then picks the documents: in an order
drawn from their ids, each that still fits into the words that their set has to give.
"""

from __future__ import annotations

from collections import deque
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.components import stored
from auditlake.session import run_folder

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2

Members = tuple[str | None, ...]


def source_targets(sizes: dict, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> dict:
    """Words to take from each source: ``share`` of all words, split by weight.

    Sources are weighed in the order of their names, null last, the weights repeating. A target
    stops at ``most`` times its source's size; what is over is shared again among the others.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        per_weight = left / sum(weight[name] for name in open_)
        full = {name for name in open_ if per_weight * weight[name] > most * sizes[name]}
        targets |= {name: most * sizes[name] if full else per_weight * weight[name] for name in full or open_}
        left -= sum(most * sizes[name] for name in full)
        open_ -= full or open_
    return {name: float(targets[name]) for name in order}


def route(sets: dict[Members, int], targets: dict, repeats: int = MAX_REPEATS) -> dict[Members, int]:
    """Words that each set of sources gives, by a flow of least cost.

    A set can give its words once for nothing, again at cost 1, and so on. All ways of one cost
    are used up, with flow turned around where that helps, before the next cost opens; as costs
    only rise, this gives the cheapest flow.
    """
    room = {name: round(target) for name, target in targets.items()}
    flow = {name: {} for name in targets}  # by source, then by set
    given = dict.fromkeys(sets, 0)

    def way(start: Members) -> list[tuple[Members, str | None]]:
        """The shortest way from a set to a source with room, as steps from a set to a source."""
        reached, through, queue = {}, {start: None}, deque([start])
        while queue:
            here = queue.popleft()
            for name in here:
                if name in reached:
                    continue
                reached[name] = here
                if room[name] > 0:
                    steps = [(here, name)]
                    while through[steps[-1][0]] is not None:
                        source = through[steps[-1][0]][0]
                        steps.append((reached[source], source))
                    return steps
                for other, words in flow[name].items():
                    if words and other not in through:
                        through[other] = (name,)
                        queue.append(other)
        return []

    for epoch in range(1, repeats + 1):
        for members, size in sets.items():
            while given[members] < epoch * size and (steps := way(members)):
                # A set on the way gives to its new source what it gave to the one before.
                turned = [(steps[i][0], steps[i + 1][1]) for i in range(len(steps) - 1)]
                amount = min(epoch * size - given[members], room[steps[0][1]], *(flow[s][m] for m, s in turned))
                for m, s in turned:
                    flow[s][m] -= amount
                for m, s in steps:
                    flow[s][m] = flow[s].get(m, 0) + amount
                room[steps[0][1]] -= amount
                given[members] += amount
    return given


class Mix(NamedTuple):
    """``documents``: (doc_id, size, sources, copies); ``targets``: (source, source_size, target)."""

    documents: DataFrame
    targets: DataFrame


def mix(docs: DataFrame, sources: Column, seed: int = 0) -> Mix:
    """How often the mix takes each document, and the target of each source.

    ``size`` is the number of words, 0 for null. ``sources`` is an array of the sources that a
    document belongs to; a null name is a source too. Which documents are taken depends on their ids and ``seed`` alone. Documents
    without words are never taken. Repeated rows count as documents of their own.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    docs.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("sources"),
        F.xxhash64("doc_id", F.lit(seed)).alias("turn"),
    ).write.parquet(folder)
    sized = spark.read.parquet(folder)

    sets = {tuple(r["sources"]): r["size"] for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = {}
    for members, size in sets.items():
        for name in members:
            sizes[name] = sizes.get(name, 0) + size
    targets = source_targets(sizes)
    given = route(sets, targets)
    plan = spark.createDataFrame(
        [(list(m), given[m] // n if n else 0, given[m] % n if n else 0) for m, n in sets.items()],
        "members array<string>, whole long, rest long",
    )
    with_rest = sized.join(F.broadcast(plan), F.col("sources").eqNullSafe(F.col("members"))).drop("members")
    chosen = _up_to_rest(with_rest)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chosen").cast("int")).otherwise(0).cast("int")
    return Mix(
        chosen.select("doc_id", "size", "sources", copies.alias("copies")),
        spark.createDataFrame(
            [(name, sizes[name], target) for name, target in targets.items()],
            "source string, source_size long, target double",
        ),
    )


def _up_to_rest(sized: DataFrame) -> DataFrame:
    """Marks documents, in their drawn order, each that fits into what its set's ``rest`` has left.

    A pass takes documents up to the first that doesn't fit. Those larger than what is then left
    never will, so the next pass goes on with the others alone, until none is left that fits.
    """
    settled = []
    while True:
        passed = stored(_until_one_is_over(sized), "mixing-pass")
        words = F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))
        spare = F.min(F.when(~F.col("chosen") & (F.col("size") > 0), F.col("size")))
        sets = passed.groupBy("sources").agg((F.first("rest") - words).alias("open"), spare.alias("least")).collect()
        again = [(r["sources"], r["open"]) for r in sets if r["least"] is not None and r["least"] <= r["open"]]
        if not again:
            return reduce(DataFrame.union, settled, passed.drop("rest"))
        left = sized.sparkSession.createDataFrame(again, "members array<string>, open long")
        rows = passed.join(F.broadcast(left), F.col("sources").eqNullSafe(F.col("members")), "left").drop("members")
        fits = ~F.col("chosen") & F.col("size").between(1, F.coalesce("open", F.lit(0)))
        settled.append(rows.where(~fits).drop("rest", "open"))
        sized = rows.where(fits).drop("rest", "chosen").withColumnRenamed("open", "rest")


def _until_one_is_over(sized: DataFrame) -> DataFrame:
    """Marks documents, in their drawn order, while a set's ``rest`` holds their words.

    The order is cut into parts: words of earlier parts come from a small table of sums, so no
    task needs to hold a whole set.
    """
    parts = sized.withColumn("part", F.shiftrightunsigned("turn", 52))
    sums = parts.groupBy("sources", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("part")) - F.col("words")
    within = Window.partitionBy("sources", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.join(sums.select("sources", "part", before.alias("before")), ["sources", "part"])
        .withColumn("chosen", F.col("before") + F.sum("size").over(within) <= F.col("rest"))
        .select("doc_id", "size", "sources", "turn", "whole", "rest", "chosen")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix by their ``source``, each row as often as it is taken; same columns.

    Null and empty texts are never taken. Rows of one ``doc_id`` are taken equally often.
    """
    taken = mix(docs, F.array("source")).documents.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
    repeated = rows.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("doc.*")
