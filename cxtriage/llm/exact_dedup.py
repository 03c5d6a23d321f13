"""Exact deduplication with a heavy-hitter split.

Texts are equal when they are the same after every run of white space became
one space.  A Misra-Gries sketch names the few digests that may be very
frequent; their exact counts verify them, and the winning row of each is
broadcast, so their copies are marked or removed on the map side and never
shuffled.  Every other digest goes through an ordinary shuffle, where no
group can be large.

Defined cases: a null text counts as empty.  The row with the smallest id
stays; among rows that also share the id exactly one stays, and a row with a
null id stays only where its group has no other id.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.llm.common import free_name, persisted, read_table, text_or_empty

# A digest held by at least this share of the rows is frequent; at most 1 / SUPPORT digests are broadcast.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white-space runs replaced by one space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "), 256))


def frequent_copies(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """(digest, keep_id, group_size) of the digests that ``support`` of the rows or more share.

    ``digests`` has the columns id and digest.  The sketch may name digests
    that are not frequent; the exact count drops them.  The result has at
    most 1 / ``support`` rows.
    """
    rows = digests.count()
    # As text, because the sketch compares binary values by identity.
    sketch = digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
    candidates = sketch.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") >= max(2, support * rows))
    )


def _is_later_copy(row_id: str, keep_id: str) -> Column:
    """Whether a frequent digest's row is surely not the one that stays."""
    return F.coalesce(F.col(row_id) > F.col(keep_id), F.col(keep_id).isNotNull())


def _first(digest: str, row_id: str) -> Column:
    return F.row_number().over(Window.partitionBy(digest).orderBy(F.col(row_id).asc_nulls_last())) == 1


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Only ids and digests are shuffled, never texts.
    """
    digests = persisted(docs.select(F.col(id_col).alias("id"), text_digest(text_or_empty(text_col)).alias("digest")))
    frequent = persisted(frequent_copies(digests, support))
    joined = digests.join(F.broadcast(frequent), "digest", "left")
    later = _is_later_copy("id", "keep_id")
    removed = joined.filter(F.col("group_size").isNotNull() & later).withColumn("kept", F.lit(False))
    group = Window.partitionBy("digest")
    ordinary = joined.filter(F.col("group_size").isNull() | ~later).select(
        "digest",
        "id",
        F.coalesce("keep_id", F.min("id").over(group)).alias("keep_id"),
        F.coalesce("group_size", F.count("*").over(group)).alias("group_size"),
        _first("digest", "id").alias("kept"),
    )
    return ordinary.unionByName(removed).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    digest, keep, size = (free_name(docs, c) for c in ("digest", "keep_id", "group_size"))
    keyed = docs.withColumn(digest, text_digest(text_or_empty(text_col)))
    digests = persisted(keyed.select(F.col(id_col).alias("id"), F.col(digest).alias("digest")))
    frequent = persisted(frequent_copies(digests, support)).toDF(digest, keep, size)
    first = free_name(docs, "first")
    return (
        keyed.join(F.broadcast(frequent), digest, "left")
        .filter(F.col(size).isNull() | ~_is_later_copy(id_col, keep))
        .withColumn(first, _first(digest, id_col))
        .filter(F.col(first))
        .select(*docs.columns)
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document of the corpus, and how many share its text."""
    return mark_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
