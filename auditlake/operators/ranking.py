"""Exact per-group row numbers without holding a group in one task.

``row_number()`` over a whole group sorts it inside one task, so a group holding a third of all
rows becomes one straggler. Here a group is numbered part by part: the rows of earlier parts come
from a small table of counts, and only the rows of one part are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, group: str, part: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... by ``part`` descending (nulls last), then ``order``."""
    newest = F.desc_nulls_last(part)
    counts = df.groupBy(F.col(group).alias("_group"), F.col(part).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy(F.desc_nulls_last("_part")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(newest, *order))
    joined = df.withColumn("_row", within).join(
        counts, F.col(group).eqNullSafe(F.col("_group")) & F.col(part).eqNullSafe(F.col("_part"))
    )
    return joined.withColumn(name, (F.col("_before") + F.col("_row")).cast("int")).drop("_group", "_part", "_before", "_row")
