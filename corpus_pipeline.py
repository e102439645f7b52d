"""From raw documents to training pieces: filter, deduplicate, mix and encode a corpus.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes each result to the shared folder
and reads it back as the next stage's documents.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.digest_index import unique_documents
from tidewater.llm.merge_dropout import encode_and_decode, number_copies
from tidewater.llm.mixing import mix, mixed_documents
from tidewater.llm.quality_ledger import passing_documents
from tidewater.llm.shared import read_documents, stage
from tidewater.llm.simhash import group_representatives


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return passing_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every text."""
    return unique_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with close fingerprints."""
    return group_representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The standard mix of sources, in shuffled shards; a document can occur twice."""
    return mixed_documents(mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document with merge-dropout, and the digest of the text they decode to; copies vary in pieces."""
    return encode_and_decode(number_copies(docs), copy="copy")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
