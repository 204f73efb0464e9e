"""From raw documents to packed training sequences.

Documents pass the quality rules, lose their near duplicates, get pseudonyms
for personal data, and are packed into sequences. Each stage reads what the
one before it kept and returns documents with all their columns; the last one
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import queries
from faultline.llm.compression_quality import keep_good
from faultline.llm.near_duplicates import drop_near_duplicates
from faultline.llm.pseudonyms import with_pseudonyms
from faultline.llm.sequence_packing import pack_documents
from faultline.llm.words import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return with_pseudonyms(docs, queries.pseudonym_key(spark))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens dealt into sequences of fixed length."""
    return pack_documents(docs, queries.packing_ranks())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("pseudonyms", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
