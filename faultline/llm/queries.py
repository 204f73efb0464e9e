"""The operators of this package applied to whole tables of documents, pages and vectors.

Every function takes the session and the folder of Parquet tables.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (bit_clusters, bpe, compression_quality, html_text, near_duplicates, pseudonyms, repeated_passages,
                           sequence_packing, shards, vector_codes, vector_search, warc)
from faultline.llm.frequent_keys import join_by_key
from faultline.llm.words import shared_folder, stored, table

SHARDS = 24
PSEUDONYM_KEY = "spark.faultline.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret behind all pseudonyms, from the job's settings; without one, a new key that links values in this run only."""
    given = spark.conf.get(PSEUDONYM_KEY, None)
    return given.encode() if given else secrets.token_bytes(32)


def _ranks(name: str) -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packing_ranks() -> bytes:
    """The vocabulary that training sequences are made of."""
    return _ranks("byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document with the multilingual byte-level BPE; digests of the ids and of the bytes."""
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(table(spark, tables_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts all documents into shards of near-equal bytes, equal texts together, for evenly loaded readers."""
    placed = shards.shard_documents(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share most of their five-word runs, and marks the one to keep of each group."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product with every hundredth vector."""
    return vector_search.highest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values of each kind that were."""
    return pseudonyms.pseudonymised(table(spark, tables_dir, "documents"), pseudonym_key(spark))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, reads the archives back, and lists what their records hold."""
    pages = table(spark, tables_dir, "pages")
    path = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_pages(pages, path, warc.repeated_payloads(pages))
    page = lambda record: F.split(record, ":")[2].try_cast("long")
    return warc.read_records(spark, path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out in lines, lists and tables."""
    return html_text.page_texts(table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into as few training sequences of 2048 tokens as possible."""
    return sequence_packing.pack_documents(table(spark, tables_dir, "documents"), packing_ranks())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and compressibility of every document, and whether the quality rules keep it."""
    return compression_quality.quality_report(table(spark, tables_dir, "documents"))


def _numbers_sha256(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with what the code loses of it and of all vectors with its label."""
    codes, books = vector_codes.compress_vectors(table(spark, tables_dir, "embeddings"), carried=F.col("label"))
    codes = stored(codes)
    errors = stored(codes.groupBy("carried").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    return join_by_key(codes, errors, "carried", "n").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(_numbers_sha256(books)).alias("codebooks_sha256"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector among sixteen, with how far vectors lie from their centroids."""
    members, centroids = bit_clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))
    members = stored(members)
    inertia = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), _numbers_sha256(centroids[k])) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier, as a digest of what is left."""
    kept = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
