"""The jobs of this package over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import (
    alignment,
    byte_pairs,
    clusters,
    licences,
    main_text,
    mixing,
    nearest,
    packing,
    personal_data,
    quality,
    repeats,
    similar_texts,
    web_archive,
)
from auditlake.sources.tables import read_table


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is worth keeping."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", quality.text_quality(docs["text"]).alias("found")).select("doc_id", "found.*")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in every document, with all spans as text and a digest of them."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(docs["text"]).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, with its source's target."""
    mixed = mixing.mix(read_table(spark, root, "documents"), F.array("source"))
    rows = mixed.documents.join(F.broadcast(mixed.targets), F.col("sources")[0].eqNullSafe(F.col("source")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in the training sequences, with its ids' digest."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, root, "documents")
    index = licences.corpus_index(docs)
    return docs.select("doc_id", licences.licence_scan(docs["text"], index).alias("found")).select("doc_id", "found.*")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives: its payload's size and digest, and record type."""
    index = web_archive.write_archives(web_archive.with_record_types(read_table(spark, root, "pages")))
    return web_archive.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(pages["html"]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return nearest.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_texts.similar_texts(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every long passage that a document shares with others."""
    return repeats.repeated_passages(read_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every 64-dimensional vector, after ten rounds from eight random vectors."""
    return clusters.cluster(read_table(spark, root, "embeddings"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers stand against each other in every document."""
    return alignment.align(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text that they decode to."""
    return byte_pairs.token_digests(read_table(spark, root, "documents"))
