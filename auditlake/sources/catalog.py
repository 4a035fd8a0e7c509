"""List a lake's files as a DataFrame, without reading their contents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_BYTES = 4


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root`` (any depth): ``path`` relative to the root,
    ``size_bytes`` and ``modified_at``.

    The ``binaryFile`` source lists files in parallel; selecting only metadata columns means
    no content is read. Partition inference is off (``recursiveFileLookup``), so segment values
    such as ``siteLuid=007`` stay text for the path parsers.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    prefix = re.sub(r"^file:(//)?", "", root.rstrip("/")) + "/"
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    path = F.regexp_replace(path, "^" + re.escape(prefix), "")
    return df.select(path.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def file_edges(files: DataFrame, root: str) -> DataFrame:
    """Add ``head_bytes`` and ``tail_bytes`` (first and last four bytes, fewer for tiny files).

    Executors open each file and read only those byte ranges, so large files cost two small
    reads each; files are spread over tasks by a hash of their path.
    """

    def edges(batches):
        import pyarrow as pa
        from pyarrow import fs as pafs

        fs, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root.rstrip("/"))
        for batch in batches:
            paths = batch.column("path").to_pylist()
            sizes = batch.column("size_bytes").to_pylist()
            heads, tails = [], []
            for rel, size in zip(paths, sizes):
                try:
                    with fs.open_input_file(f"{base}/{rel}") as f:
                        n = min(EDGE_BYTES, size)
                        heads.append(f.read_at(n, 0))
                        tails.append(f.read_at(n, max(size - n, 0)))
                except Exception:
                    heads.append(None)
                    tails.append(None)
            yield batch.append_column("head_bytes", pa.array(heads, pa.binary())).append_column(
                "tail_bytes", pa.array(tails, pa.binary()))

    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
    return files.repartition(F.xxhash64("path")).mapInArrow(edges, f"{cols}, head_bytes binary, tail_bytes binary")
