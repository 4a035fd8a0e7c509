"""Structured Streaming: append each landed event file's mapped rows exactly once.

The source watches a lake root for new files (any depth, any extension) and opens only those that the mapping
reads. Files are read line by line, so a large one is split over several tasks, and many small ones share a
task; where line numbers are needed, they are counted within the pieces of a file. A batch takes a bounded
number of files, so what the driver holds for it doesn't grow with a backlog.
Each micro-batch is mapped with the same declared mapping as the batch transform and written under a
directory named by its batch id, so a replayed batch overwrites its own output instead of duplicating it.
The checkpoint records which files have been processed; a stop and restart resumes from it. Late events are
kept: nothing is filtered by event time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.mapping import Mapping, in_scope, unify_events
from auditlake.operators.schema import malformed_by_block
from auditlake.operators.sinks import write_parquet
from auditlake.sources.events import file_lines, plain_paths, relative_paths

FILES_PER_BATCH = 20_000
# Event files are small and many. At Spark's default cost of opening one (4 MB) a task would get only some thirty
# of them. Executors share the listing in one job, split where the folders first branch, and in far fewer tasks
# than the default of up to 10,000, each of which the driver keeps track of.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "65536",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def event_file_stream(spark: SparkSession, source_root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Lines of new files under ``source_root``, with the file and the block of it that they come from."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return file_lines(reader.load(source_root))


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings but for those that suit many small files, as it reads nothing else."""
    own = spark.newSession()
    for name, value in {**spark.conf.getAll, **SMALL_FILES}.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


def start_batches(spark: SparkSession, source_root: str, mapping: Mapping, process: Callable[[DataFrame, int], None],
                  checkpoint: str, quarantine_path: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = FILES_PER_BATCH, interval: str = "1 minute") -> StreamingQuery:
    """Run ``process`` on the lines (``path``, ``line``) and number of every batch of new files.

    It gets the lines of files in the mapping's scope; malformed ones among them go to ``quarantine_path`` with
    path and line number.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        def quarantine() -> None:
            if quarantine_path:
                write_parquet(malformed_by_block(batch), f"{quarantine_path}/batch_id={batch_id}")

        # Most batches are small, so their time goes into starting jobs: both outputs are written at once.
        with ThreadPoolExecutor(1) as beside:
            quarantined = beside.submit(inheritable_thread_target(batch.sparkSession)(quarantine))
            process(batch.select("path", "line"), batch_id)
        quarantined.result()

    files = event_file_stream(_own_session(spark), source_root, max_files_per_trigger)
    lines = relative_paths(plain_paths(files), source_root).where(in_scope("path", mapping))
    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_events(spark: SparkSession, source_root: str, mapping: Mapping, table_path: str, checkpoint: str,
                  quarantine_path: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = FILES_PER_BATCH, interval: str = "1 minute") -> StreamingQuery:
    """Start the append job; with ``available_now`` it processes every new file and stops, else it looks
    for new ones every ``interval`` until it is stopped."""

    def append(lines: DataFrame, batch_id: int) -> None:
        write_parquet(unify_events(lines, mapping), f"{table_path}/batch_id={batch_id}")

    return start_batches(spark, source_root, mapping, append, checkpoint, quarantine_path, available_now, max_files_per_trigger,
                         interval)


def read_appended(spark: SparkSession, table_path: str, mapping: Mapping) -> DataFrame:
    """The appended table: every committed batch directory, in the mapping's schema."""
    return spark.read.schema(mapping.schema_ddl).parquet(f"{table_path}/batch_id=*")
