"""Table sinks: typed Parquet and CSV, optionally partitioned.

Partitioned writes do not shuffle by the partition column first: a hot value (one site can
hold a third of all rows) would otherwise land in one task. Each task writes its own files per
value instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.session import apply_output_settings

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                  mode: str = "overwrite") -> str:
    """Write typed Parquet; a rerun replaces the previous output once the new one is complete.

    A failed rewrite leaves the old table in place. The old one is kept beside the new one under
    a hidden name, for the storage's own retention to remove. Null partition values get their own
    ``__HIVE_DEFAULT_PARTITION__`` directory. Timestamps are written as microsecond Parquet
    timestamps so that filters on them push down.
    """
    apply_output_settings(df.sparkSession)
    _write(df.write, path, partition_by, mode, "parquet")
    return path


def _write(writer: DataFrameWriter, path: str, partition_by, mode: str, kind: str) -> None:
    """Write to ``path``, or for a replacement beside it and then change names."""
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    jvm = writer._spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(writer._spark._jsparkSession.sessionState().newHadoopConf())
    if mode != "overwrite" or not fs.exists(target):
        writer.mode(mode).format(kind).save(path)
        return
    beside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    writer.format(kind).save(beside.toString())
    replaced = beside.suffix("-replaced")
    if not fs.rename(target, replaced):
        raise OSError(f"could not move the old table away from {path}")
    if not fs.rename(beside, target):
        fs.rename(replaced, target)  # the old table stays
        raise OSError(f"could not put the new table in place of {path}")


NO_VALUE = "none"


def write_parts(df: DataFrame, path: str, parts: dict[str, Column], gather: bool = True) -> str:
    """Write Parquet partitioned by values derived from the rows, replacing an earlier output.

    ``parts`` names each partition column with its value. Null and empty values share the partition
    ``none``. The table's own columns all stay in the files, so they read back exactly as they were.
    Unless the caller has dealt the rows itself, those of one partition are brought together first, so
    that each has few files; Spark splits one that holds much of the table over several tasks.
    """
    for name, value in parts.items():
        text = value.cast("string")
        df = df.withColumn(name, F.when(text.isNull() | (text == ""), F.lit(NO_VALUE)).otherwise(text))
    if gather:
        df = df.hint("rebalance", *map(F.col, parts))
    return write_parquet(df, path, partition_by=tuple(parts))


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Iterable[str], keep: bool = False) -> DataFrame:
    """Read what ``write_parts`` wrote, with the given schema; ``keep`` adds the partition columns.

    Filters on the partition columns choose which files are read.
    """
    names = list(parts)
    whole = T.StructType([*schema.fields, *(T.StructField(name, T.StringType()) for name in names)])
    table = spark.read.schema(whole).parquet(path)
    return table if keep else table.drop(*names)


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
              mode: str = "overwrite") -> str:
    """CSV with a header in every file, columns in schema order, null as an empty field,
    timestamps as ISO UTC text and quotes doubled inside quoted fields.

    Partition columns stay inside the files: partitioning is on copies of them, so the
    directory names are the copies' (``_part_<col>=<value>``).
    """
    out = df
    part_cols = []
    for c in partition_by:
        out = out.withColumn(f"_part_{c}", F.col(c))
        part_cols.append(f"_part_{c}")
    writer = (
        out.write
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timeZone", "UTC")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    )
    _write(writer, path, part_cols, mode, "csv")
    return path
