"""Read paged JSON lookup documents as ``path, body`` rows, one per page file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page file under ``root`` (any depth) as one row: ``path`` relative to the root and
    ``body`` (the whole document). Pages are small by construction (one API page each)."""
    df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    prefix = re.sub(r"^file:(//)?", "", root.rstrip("/")) + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    path = F.regexp_replace(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^" + re.escape(prefix), "")
    return df.select(path.alias("path"), F.col("value").alias("body"))
