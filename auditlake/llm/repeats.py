"""Passages that repeat across documents, found by chunks that the text itself delimits.

A rolling hash over the last bytes decides after which words a chunk ends. The same passage so
falls into the same chunks wherever it stands, and text put in before it moves no border but the
nearest ones. What is compared, by digest, are stretches of neighbouring chunks as long as the
shortest passage: single chunks are short enough to meet by chance, each in another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.hashing import BYTE_VALUES, range_hashes
from auditlake.llm.texts import words

CHUNK_WORDS = 4  # on average
MIN_PASSAGE_WORDS = 25
_ROLLING_STEPS = (1, 2, 4, 8)  # double the bytes that the hash covers, up to 16
_CUT_BELOW = np.uint64(2**64 // CHUNK_WORDS)
TEXTS_TOGETHER = 500


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte: the byte's number plus twice the hash before it.

    Only the last 16 bytes count. Their numbers are shifted to the top of 64 bits, where the
    comparison with the limit for a cut looks.
    """
    rolled = BYTE_VALUES[data]
    for step in _ROLLING_STEPS:
        before = np.zeros_like(rolled)
        before[step:] = rolled[:-step]
        rolled = rolled + (before << np.uint64(step))
    return rolled


def chunks(text: str | None, min_words: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digest, first word, end word) of the chunks of a text, in order.

    Each is taken together with as many of the next ones as make up ``min_words``; those too near
    the end of the text for that are left out.
    """
    text_words = words(text)
    if not text_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(b" ".join(text_words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    cuts = np.flatnonzero(gear_hashes(data)[gaps] < _CUT_BELOW) if len(gaps) else gaps
    first, end = np.concatenate([[0], gaps[cuts] + 1]), np.concatenate([gaps[cuts], [len(data)]])
    starts = np.concatenate([[0], cuts + 1, [len(text_words)]])
    last = np.searchsorted(starts[1:], starts[:-1] + min_words)
    last = last[last < len(end)]
    return range_hashes(data, first[: len(last)], end[last]).astype(np.int64), starts[: len(last)], starts[last + 1]


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, digest, first_word, end_word) of every stretch of every text, some texts at a time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(first, TEXTS_TOGETHER)
                found = [chunks(text.as_py(), min_words) for text in part["text"]]
                rows = np.repeat(np.arange(len(part)), [len(digests) for digests, _, _ in found])
                digests, starts, ends = map(np.concatenate, zip(*found))
                columns = [pa.array(digests), pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(rows)), *columns], names)

    names = ["doc_id", "digest", "first_word", "end_word"]
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(cut, "doc_id long, digest long, first_word int, end_word int")


def repeated_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """(doc_id, first_word, n_words, first_doc_id, removable) for each repeated passage.

    A passage is made of overlapping stretches of at least ``min_words`` words, each of which
    another document holds whole; the words at its ends, up to the nearest chunk borders, are not
    counted. ``first_doc_id`` is the document that is the smallest to hold most of these stretches.
    The passage can be removed from all others.
    Texts that are null or shorter than that have none, and rows that repeat an id are no
    documents of their own.
    """
    pieces = _stretches(docs, min_words)
    shared = (
        pieces.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    found = pieces.join(shared, "digest").drop("digest").distinct()
    in_text = Window.partitionBy("doc_id").orderBy("first_word")
    starts_run = F.coalesce(F.lag("end_word").over(in_text) <= F.col("first_word"), F.lit(True))
    runs = found.withColumn("starts", starts_run.cast("int")).withColumn("run", F.sum("starts").over(in_text))
    return (
        runs.groupBy("doc_id", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
            F.mode("first_doc_id", True).alias("first_doc_id"),
        )
        .select("doc_id", "first_word", "n_words", "first_doc_id", (F.col("first_doc_id") < F.col("doc_id")).alias("removable"))
    )
