"""Collocations: word sequences found together far more often than their parts suggest.

The texts form a weighted de Bruijn graph for each language.  Every word
occurrence gives one edge: the longest phrase that starts at it, up to
``max_words`` words or the end of its piece.  Edges are summed once.  The count
of any shorter phrase then is the flow through its node: the weight of all
edges that begin with it.  Edges shortened by the end of a piece carry the
correction for phrases that end there, so no shorter phrase is counted in the
texts again.  Where a phrase always continues into the same longer phrase, the
two lie on an unbranched path and only the longer one is kept.

Most edges can't matter, because a pair of neighbouring words in them is too
rare.  A first pass counts pairs by a hash into a fixed number of slots; edges
end before a pair whose slot stays under ``min_count``.  Pairs that share a
slot only add to its count, so no frequent phrase is ever cut.

Defined cases: a null text is empty and a null language is ``und``; texts
without words give nothing; repeated rows count each time; an empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.llm.common import persisted, read_table, ship_package, text_slices

# Pairs of words are counted in this many slots; the frequent ones make a bitmap of 16 MB.
SLOTS = 1 << 27
# Candidates of one language are ranked in this many parts before their best meet.
RANKING_PARTS = 64

_BREAK = b"\xff"  # never part of UTF-8 text
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)


def coded_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers into their distinct words; 0 stands between pieces and at both ends."""
    words = _BREAK.join([b"", *texts, b""]).translate(_FOLD).replace(_BREAK, b" \xff ").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def pair_slots(codes: np.ndarray, words: pa.Array, lang: str) -> np.ndarray:
    """The slot of the pair that starts at each word but the last."""
    hashes = np.array([zlib.crc32(w) for w in words.to_pylist()], np.uint64)
    first = (hashes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(zlib.crc32(lang.encode())))[codes[:-1]]
    mixed = (first ^ (first >> np.uint64(29))) + hashes[codes[1:]]
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for part, texts in text_slices(batch, 1, max_bytes=8_000_000):
            groups = defaultdict(list)
            for lang, text in zip(part.column(0).to_pylist(), texts):
                groups[lang].append(text)
            yield from groups.items()


def _frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each slot: whether its pairs occur ``min_count`` times or more together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            codes, words = coded_words(texts)
            inside = (codes[:-1] != 0) & (codes[1:] != 0)
            slots, n = np.unique(pair_slots(codes, words, lang)[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], ["slot", "n"])

    frequent = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    bit = F.col("slot") + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part, found in parts.toLocalIterator():  # at most SLOTS bits in all
        start = (part - 1) * len(found)
        bits[start : start + len(found)] = np.frombuffer(found, np.uint8)
    return bits


def phrase_edges(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(lang, size, phrase, n): the graph's edges, the longest useful phrase at every word occurrence.

    ``docs`` has the columns lang and text, text as binary.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(docs, min_count))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for lang, texts in _by_language(batches):
            codes, words = coded_words(texts)
            slots = pair_slots(codes, words, lang)
            joined = (codes[:-1] != 0) & (codes[1:] != 0) & (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            size = (codes != 0).astype(np.int32)
            onward = joined
            for more in range(1, max_words):
                size[: len(onward)] += onward
                onward = onward[:-1] & joined[more:]
            alone = np.bincount(codes[size == 1], minlength=1)
            used = np.flatnonzero(alone)
            found = [(1, words.take(pa.array(used)), alone[used])]
            for k in range(2, max_words + 1):
                starts = np.flatnonzero(size == k)
                parts = [words.take(pa.array(codes[starts + i])) for i in range(k)]
                found.append((k, pc.binary_join_element_wise(*parts, b" "), np.ones(len(starts), np.int64)))
            for k, phrases, n in found:
                columns = [pa.repeat(lang, len(n)), pa.repeat(pa.scalar(k, pa.int32()), len(n)), phrases, pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])

    found = docs.mapInArrow(edges, "lang string, size int, phrase binary, n long")
    return found.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def node_flows(edges: DataFrame) -> DataFrame:
    """(lang, size, phrase, n) of every phrase an edge begins with; the empty phrase carries the count of all words."""
    starts = F.transform(F.sequence(F.lit(0), "size"), lambda k: F.struct(k.alias("size"), F.call_function("substring_index", "phrase", F.lit(" "), k).alias("phrase")))
    return edges.select("lang", F.explode(starts).alias("node"), "n").groupBy("lang", "node.size", "node.phrase").agg(F.sum("n").alias("n"))


def _without_first(phrase: str) -> F.Column:
    return F.expr(f"substr({phrase}, instr({phrase}, ' ') + 1)")


def compacted(phrases: DataFrame) -> DataFrame:
    """The phrases that no longer phrase carries on with all their occurrences.

    Looking one word further is enough: if a longer phrase has the same count, so has every phrase between the two.
    """
    shorter = F.array(F.call_function("substring_index", "phrase", F.lit(" "), F.col("size") - 1), _without_first("phrase"))
    carried = phrases.filter("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n").distinct()
    return phrases.join(carried, ["lang", "phrase", "n"], "left_anti")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut in two: how often the parts occur, and how much more often than by chance they meet."""
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {
            "first": F.call_function("substring_index", "phrase", F.lit(" "), F.col("cut")),
            "rest": F.call_function("substring_index", "phrase", F.lit(" "), F.col("cut") - F.col("size")),
        }
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals hold the products exactly where 64 bits would not.
    score = F.expr("(1000BD * cast(a as decimal(15)) * cast(n as decimal(17))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")
    met = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    return met.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language that occur ``min_count`` times or more, strongest first."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text"))
    flows = node_flows(phrase_edges(texts, min_count, max_words))
    counts = persisted(flows.filter((F.col("n") >= min_count) | (F.col("size") == 0)))
    phrases = compacted(counts.filter("size > 1")).withColumnRenamed("n", "a")
    scored = _scored(phrases.join(counts.filter("size = 0").select("lang", "n"), "lang"), counts.filter("size > 0"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the corpus."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
