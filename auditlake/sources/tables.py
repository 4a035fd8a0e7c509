"""The lake's tables as DataFrames, one Parquet dataset per name under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.session import apply_wide_row_settings

LAKE_TABLES = (
    "event_lines",
    "landed_files",
    "file_listing",
    "snapshot_records",
    "lookup_pages",
    "field_mappings",
    "load_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table whose rows cost much CPU each (raw JSON lines), spread over all cores.

    A table that plans into fewer scan splits than there are cores (a small table, often one
    row group) would leave most cores idle while one task parses everything. Only then are
    its rows dealt round-robin to every core. A large table already scans as at least one
    split per core and is read as it is, with no shuffle; the check reuses the scan's own file
    listing, so it costs no extra storage calls.
    """
    apply_wide_row_settings(spark)
    df = spark.read.parquet(table_path(root, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
