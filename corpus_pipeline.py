"""From raw documents to packed training sequences, in stages that can each be run alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import mixing, packing, personal_data, quality, similar_texts
from auditlake.llm.components import stored
from auditlake.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents worth keeping, without their failing lines."""
    return quality.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar_texts.distinct_documents(docs)


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the training mix, each as often as it is taken."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every token piece in the training sequences."""
    pieces = packing.token_pieces(docs)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", clean),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
