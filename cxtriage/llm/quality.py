"""Quality selection by importance resampling.

Two bags of hashed word n-grams model the corpus and a target (documents
labelled good).  A document's log weight is the log ratio of its likelihood
under the two models, scaled to a common length; documents are then drawn
without replacement in proportion to their weights, by adding Gumbel noise to
the log weights and taking the k largest.  k is the number of documents whose
weight reaches a floor that parts the labelled good documents from the bad
ones, so documents that look like the target stay and the clearly different
ones go.

Defined cases: a null or empty text has no n-grams and weight 0.  The noise
depends on the id only: rows that share an id and a text share the decision.
Without any target document every weight is 0 and every document stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import bounded_sample, free_name, persisted, read_table, ship_package, text_slices

BUCKETS = 10_000
# Every text weighs as if it had so many n-grams: long texts would else collect far larger weights, good or bad, than short ones.
COMMON_LENGTH = 10_000
# At most so many labelled documents stand for the target (chosen by a hash of their ids).
TARGET_ROWS = 20_000
# A lost target document weighs as much as so many bad ones kept, each as a share of its kind.
LOSS_WEIGHT = 50
# Without any document labelled bad, the share of target documents below the selection's cut.
TARGET_LOSS = 0.005


def ngram_buckets(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of a text's words and word pairs."""
    words = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)
    return (np.concatenate([words, pairs >> np.uint64(7)]) % np.uint64(buckets)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(is_target, text) -> per bucket, the n-grams of the corpus and of the target in this task."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part, texts in text_slices(batch, 1):
            for is_target, text in zip(part.column(0).to_pylist(), texts, strict=True):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                counts[0] += found
                if is_target:
                    counts[1] += found
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["bucket", "corpus", "target"])


def fit_log_ratios(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """log(target probability / corpus probability) of every bucket, counted over all documents.

    ``target_ids`` is a bounded table with the column ``id``.
    """
    ship_package(docs.sparkSession)
    flagged = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")).join(
        F.broadcast(target_ids.select("id", F.lit(True).alias("is_target"))), "id", "left"
    )
    counted = (
        flagged.select("is_target", "text")
        .mapInArrow(_count, "bucket long, corpus long, target long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        .toPandas()
    )
    counts = np.full((2, BUCKETS), 0.5)
    counts[:, counted["bucket"].to_numpy(np.int64)] += counted[["corpus", "target"]].to_numpy(float).T
    if counted["target"].sum() == 0:
        return np.zeros(BUCKETS)
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def log_weight(log_ratios: np.ndarray) -> Callable[[Column], Column]:
    """The column function giving a text's log importance weight."""

    def weigh(texts: pd.Series) -> pd.Series:
        found = (log_ratios[ngram_buckets(t or b"")] for t in texts)
        return pd.Series([COMMON_LENGTH * float(x.mean()) if len(x) else 0.0 for x in found], dtype=float)

    weigh_column = F.pandas_udf(weigh, "double")
    return lambda text: weigh_column(text.cast("string").cast("binary"))


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise drawn from a hash of ``key``: the same on every run and retry."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, name: str, k: int, slices: int = 1024) -> float:
    """The k-th largest value of a column, by counting ever narrower slices; nothing is sorted or collected."""
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        width = (high - low) / slices
        if low + width == low:
            break
        slot = F.least(F.floor((F.col(name) - low) / width), F.lit(slices - 1))
        counts = dict(values.filter(F.col(name).between(low, high)).groupBy(slot.alias("slot")).count().collect())
        for slot_no in sorted(counts, reverse=True):
            if above + counts[slot_no] >= k:
                break
            above += counts[slot_no]
        inside = values.filter(F.col(name).between(low, high)).filter(slot == slot_no)
        low, high = inside.agg(F.min(name), F.max(name)).first()
    return low


def selection_floor(good: np.ndarray, bad: np.ndarray) -> float | None:
    """The log weight from which documents are wanted, by those of labelled ones; None without good ones.

    It lies in the middle between two of them, where good ones lost and bad ones kept cost least together.
    """
    if not len(good):
        return None
    if not len(bad):
        return float(np.quantile(good, TARGET_LOSS))
    seen = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([seen[:1], (seen[1:] + seen[:-1]) / 2])
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    kept = 1 - np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[(LOSS_WEIGHT * lost + kept).argmin()])


def fit_selection(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
                  target_rows: int = TARGET_ROWS) -> tuple[DataFrame, Callable[[Column], Column], float]:
    """Every document's (id, log_weight, draw), the weight function, and the smallest draw that is selected.

    ``labels`` has the columns ``doc_id`` and ``quality``; 1 marks a target document, 0 a bad one.
    At most ``target_rows`` of each kind are used.
    """
    good = labels.filter(F.col("quality") == 1).select(F.col("doc_id").alias("id")).distinct()
    half = F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(2)) == 0
    target = persisted(bounded_sample(good, "id", target_rows, seed).withColumn("fits", half))
    weigh = log_weight(fit_log_ratios(docs, target.filter("fits"), id_col, text_col))
    weights = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col)).alias("log_weight"))
    draws = persisted(weights.withColumn("draw", F.col("log_weight") + gumbel(F.col("id"), seed)))
    # The other half of the target helps to set the cut, as the model favours what it has counted.
    bad = bounded_sample(labels.filter(F.col("quality") == 0).select(F.col("doc_id").alias("id")).distinct(), "id", target_rows, seed)
    labelled = target.filter("not fits").select("id", F.lit(True).alias("good")).unionByName(bad.withColumn("good", F.lit(False)))
    found = draws.join(F.broadcast(labelled), "id").select("good", "log_weight").toPandas()
    is_good = found["good"].to_numpy(bool)
    floor = selection_floor(found["log_weight"].to_numpy()[is_good], found["log_weight"].to_numpy()[~is_good])
    wanted = 0 if floor is None else draws.filter(F.col("log_weight") >= floor).count()
    return draws, weigh, kth_largest(draws, "draw", wanted) if wanted else float("-inf")


def select_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """The rows of ``docs`` that the resampling selects, with their own columns.

    The weight is computed again while filtering, which costs less than shuffling the texts.
    """
    _, weigh, cut = fit_selection(docs, labels, id_col, text_col, seed)
    draw = free_name(docs, "draw")
    return docs.withColumn(draw, weigh(F.col(text_col)) + gumbel(F.col(id_col), seed)).filter(F.col(draw) >= cut).drop(draw)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log importance weight, its draw, and whether the resampling keeps it."""
    draws, _, cut = fit_selection(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    )
    return draws.select(F.col("id").alias("doc_id"), "log_weight", "draw", (F.col("draw") >= cut).alias("kept"))
