"""SimHash near-duplicate groups.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form groups.
Fingerprints are cut into blocks such that any close pair agrees on several
whole blocks; fingerprints meet on those blocks, and the Hamming distance is
then checked.  Only distinct fingerprints take part, so copies cost nothing.

A meeting never emits all its pairs: a small one emits its links, a larger one
a spanning forest of them.  A meeting of more than ``CROWD`` fingerprints is
not held in memory; its members are linked through shared midpoints instead,
which is exact too.

Defined cases: a null or empty text has fingerprint zero, linked like any
other.  Documents are identified by their ids: rows that share an id share its
fate, a row with a null id always stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import persisted, read_table, ship_package, text_slices
from cxtriage.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Close fingerprints agree on at least BLOCKS - MAX_BITS of BLOCKS blocks.
BLOCKS = 7
# The most fingerprints of one meeting that a task holds.
CROWD = 100_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; a bit is set where more than half the shingle hashes have it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], stops[:-1]])
    width = min(shingle_words, len(words))
    hashes = [
        xxhash.xxh64_intdigest(joined[a:b], 42)
        for a, b in zip(starts[: len(words) - width + 1].tolist(), (stops[width - 1 :] - 1).tolist(), strict=True)
    ]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document."""
    ship_package(docs.sparkSession)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                values = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), values], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(
        fingerprints, f"id {id_type}, fingerprint long"
    )


def block_keys(name: str, max_bits: int, blocks: int) -> Column:
    """One key for every choice of blocks on which a close pair may agree: the kept bits and the choice."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    keys = []
    for choice, kept in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(kept)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.col(name).bitwiseAND(F.lit(mask)), F.lit(choice)))
    return F.array(*keys)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what all close pairs of ``values`` connect: each value is reached once."""
    waiting = values
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            value = reached.pop()
            close = _close(waiting, value, max_bits)
            found, waiting = waiting[close], waiting[~close]
            yield from ((int(value), int(x)) for x in found)
            reached.extend(found)


def midpoint_keys(name: str, max_bits: int) -> Column:
    """Every value within half of ``max_bits`` of the fingerprint: close pairs share one, and few fingerprints share any."""
    flips = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    signed = [x - ((x >> 63) << 64) for x in flips]
    return F.transform(F.lit(signed), lambda x: x.bitwiseXOR(F.col(name)))


def _small_meeting_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All links of meetings of a few fingerprints: rows at distance 1, 2, ... that share a key."""
    step = 1
    while (same := keys[step:] == keys[:-step]).any():
        a, b = values[:-step][same], values[step:][same]
        close = _close(a, b, max_bits)
        yield a[close], b[close]
        step += 1


def _link_meetings(batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int, small: int = 16) -> Iterator[pa.RecordBatch]:
    """(key, fingerprint) in key order -> links (a, b); a member of a meeting over ``crowd`` gives (a, null)."""

    def rows(a, b=None) -> pa.RecordBatch:
        a = pa.array(a, pa.int64())
        return pa.RecordBatch.from_arrays([a, pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())], names=["a", "b"])

    def linked(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
        few = np.repeat(sizes <= small, sizes)
        for a, b in _small_meeting_links(keys[few], values[few], max_bits):
            yield rows(a, b)
        for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
            if found := list(spanning_links(values[start : start + size], max_bits)):
                yield rows(*zip(*found, strict=True))

    keys, values, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        new_keys, new_values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if crowded is not None:
            more = new_keys == crowded
            yield rows(new_values[more])
            new_keys, new_values = new_keys[~more], new_values[~more]
        if not len(new_keys):
            continue
        keys, values = np.concatenate([keys, new_keys]), np.concatenate([values, new_values])
        whole = int(np.searchsorted(keys, keys[-1]))
        yield from linked(keys[:whole], values[:whole])
        keys, values = keys[whole:], values[whole:]
        if len(keys) > crowd:
            crowded = keys[0]
            yield rows(values)
            keys, values = keys[:0], values[:0]
    yield from linked(keys, values)


def _links(fingerprints: DataFrame, keys: Column, max_bits: int, crowd: int) -> DataFrame:
    """Links between distinct fingerprints that share one of ``keys`` and differ in at most ``max_bits`` bits."""
    return (
        fingerprints.select(F.explode(keys).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _link_meetings(batches, max_bits, crowd), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS, blocks: int = BLOCKS, crowd: int = CROWD) -> DataFrame:
    """(id, fingerprint, component_id) of every document; component_id is the smallest id it is linked to."""
    prints = persisted(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = persisted(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    links = persisted(_links(distinct, block_keys("fingerprint", max_bits, blocks), max_bits, crowd))
    crowds = links.filter(F.col("b").isNull()).select(F.col("a").alias("fingerprint")).distinct()
    if not crowds.isEmpty():
        links = links.filter(F.col("b").isNotNull()).unionByName(
            _links(crowds, midpoint_keys("fingerprint", max_bits), max_bits, crowd)
        )
    members = connected_components(links).withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "component").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with their own columns."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    copies = groups.groupBy("id").agg(F.bool_and(F.col("id") != F.col("component_id")).alias("is_copy")).filter("is_copy")
    return docs.join(copies.select(F.col("id").alias(id_col)), id_col, "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
