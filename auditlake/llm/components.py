"""Connected components of a graph given by its links, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to shared storage and read back, which cuts its lineage."""
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is its smallest node.

    Nodes take the smallest label around them and then their label's own label, which doubles
    the reach of each round, until a round changes nothing.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = stored(labels.withColumn("component", F.least("node", "component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("least"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("component", "least").alias("via"), F.col("component").alias("before")
        )
        of_label = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = lower.join(of_label, "via", "left").select("node", F.least("via", "further").alias("component"), "before")
        after = stored(after, "labels")
        if after.where("component <> before").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
