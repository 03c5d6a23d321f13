"""From raw documents to packed training sequences, one operator a stage.

Every stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  Between stages the documents are written as Parquet to the
session's shared work folder and read again, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cxtriage.llm.exact_dedup import drop_copies
from cxtriage.llm.mixing import mix_sources
from cxtriage.llm.packing import pack_documents
from cxtriage.llm.quality import select_documents
from cxtriage.llm.simhash import drop_near_copies
from cxtriage.session import shared_work_dir
from cxtriage.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return select_documents(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: fingerprints of four-word shingles that differ in up to four bits."""
    return drop_near_copies(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces and their places in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
