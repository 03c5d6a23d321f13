"""Exact search for the vectors with the highest inner products.

Every query meets every candidate, in blocks: a tile of candidate vectors and a
block of queries are multiplied as matrices.  Scores are never stored.  Each
round counts them in a histogram for each query, over the range that must hold
its k-th highest score; the sums of all tiles show which bin holds it, and the
next round splits that bin.  When bins are one score wide the k-th value is
known exactly.  A last pass keeps the scores from that value up, and ties go to
smaller ids.

A tile reports a query's bins from the top only until they hold k scores: lower
ones can't hold the k-th highest of all.  What is shuffled therefore grows with
the number of tiles, not of scores.

Components are scaled by ``scale`` and rounded down to integers, so scores are
exact.  Defined cases: a vector that is null, or has a null or non-finite
component, takes no part, nor does a row without an id or a vector whose
squared length passes 2^61, as its scores might not fit a long integer.  A
shorter vector counts as continued with zeros.  A query never finds a row with
its own id; rows that repeat an id are found, or answered, each on its own.
With fewer than k others, all of them are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.llm.common import persisted, read_table, ship_package

BINS = 4096
TILE_BYTES = 2_000_000
QUERIES_A_BLOCK = 512
LONGEST = 2.0**61

BLOCK = "ids binary, width int, matrix binary, longest double"


def integer_matrix(vectors: pa.ListArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The scaled vectors as rows of a matrix, and which rows of ``vectors`` they are."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    with np.errstate(all="ignore"):
        usable = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & ((matrix**2).sum(1) <= LONGEST))
    return matrix[usable].astype(np.int64), usable


def packed(vectors: DataFrame, scale: float, rows_at_most: int | None = None) -> DataFrame:
    """Rows of (id, vector) packed into blocks: many vectors in one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, usable = integer_matrix(batch.column(1), scale)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[usable].astype(np.int64)
            rows = min(rows_at_most or len(ids), max(1, TILE_BYTES // (8 * matrix.shape[1] + 8)))
            for i in range(0, len(ids), max(1, rows)):
                part = matrix[i : i + rows]
                longest = float(np.sqrt((part.astype(float) ** 2).sum(1)).max())
                yield pa.RecordBatch.from_pylist(
                    [{"ids": ids[i : i + rows].tobytes(), "width": part.shape[1], "matrix": part.tobytes(), "longest": longest}],
                    pa.schema([("ids", pa.binary()), ("width", pa.int32()), ("matrix", pa.binary()), ("longest", pa.float64())]),
                )

    return vectors.mapInArrow(pack, BLOCK)


def scores(query: dict, tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the queries and candidates, and their inner products; the lowest integer where the ids are equal."""
    left, right = (np.frombuffer(x["matrix"], np.int64).reshape(-1, x["width"]) if x["width"] else np.zeros((len(x["ids"]) // 8, 0), np.int64) for x in (query, tile))
    shared = min(left.shape[1], right.shape[1])
    left, right = left[:, :shared], right[:, :shared]
    if query["longest"] * tile["longest"] < 2.0**52:  # floating point holds every partial sum exactly
        found = (left.astype(float) @ right.astype(float).T).astype(np.int64)
    else:
        found = left @ right.T
    asked, ids = np.frombuffer(query["ids"], np.int64), np.frombuffer(tile["ids"], np.int64)
    found[asked[:, None] == ids] = np.iinfo(np.int64).min
    return asked, ids, found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, row["query"], row["tile"]


def _histograms(pairs: DataFrame, k: int, width: int, step: int) -> DataFrame:
    """(block, place, bin, n): each tile's highest bins of every query, until they hold ``k`` scores.

    Only the ``width`` scores from the query's ``low`` on count; bins are ``step`` wide.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, query, tile in _pairs(batches):
            _, _, found = scores(query, tile)
            low = np.array(row["low"])[:, None]
            place, column = np.nonzero((found >= low) & (found - low < width))
            bins = (found[place, column] - low[place, 0]) // step
            counts = np.bincount(place * BINS + bins, minlength=len(found) * BINS).reshape(-1, BINS)[:, ::-1]
            above = np.cumsum(counts, 1) - counts
            place, bins = np.nonzero((counts > 0) & (above < k))
            arrays = [pa.repeat(row["block"], len(place)), pa.array(place, pa.int32()), pa.array(BINS - 1 - bins, pa.int64()), pa.array(counts[place, bins], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["block", "place", "bin", "n"])

    return pairs.mapInArrow(count, "block long, place int, bin long, n long").groupBy("block", "place", "bin").agg(F.sum("n").alias("n"))


def _narrowed(ranges: DataFrame, histograms: DataFrame, step: int) -> DataFrame:
    """The ranges cut down to the bin that holds each query's ``missing``-th highest score.

    Without one, fewer scores than wanted exist, and the range stays at its lower end.
    """
    one = Window.partitionBy("block", "place")
    reached = F.sum("n").over(one.orderBy(F.desc("bin")))
    hit = histograms.withColumn("reached", reached).join(ranges, ["block", "place"]).filter(
        (F.col("reached") >= F.col("missing")) & (F.col("reached") - F.col("n") < F.col("missing"))
    )
    moved = hit.select("block", "place", "bin", (F.col("reached") - F.col("n")).alias("higher"))
    return ranges.join(moved, ["block", "place"], "left").select(
        "block", "place",
        (F.col("low") + F.coalesce("bin", F.lit(0)) * step).alias("low"),
        (F.col("missing") - F.coalesce("higher", F.lit(0))).alias("missing"),
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """(block, place, query_id, id, score) of scores from each query's k-th value up; of one tile's ties, the ``k`` smallest ids."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, query, tile in _pairs(batches):
            asked, ids, found = scores(query, tile)
            place, column = np.nonzero((found >= np.array(row["low"])[:, None]) & (found > np.iinfo(np.int64).min))
            value, other = found[place, column], ids[column]
            order = np.lexsort((other, -value, place))
            place, value, other = place[order], value[order], other[order]
            first = np.arange(len(place)) - np.searchsorted(place, place) < k
            place, value, other = place[first], value[first], other[first]
            arrays = [pa.repeat(row["block"], len(place)), pa.array(place, pa.int32()), pa.array(asked[place]), pa.array(other), pa.array(value)]
            yield pa.RecordBatch.from_arrays(arrays, ["block", "place", "query_id", "id", "score"])

    return pairs.mapInArrow(keep, "block long, place int, query_id long, id long, score long")


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` candidates with the highest inner product for every query.

    Both tables have the columns id and vector.
    """
    ship_package(candidates.sparkSession)
    numbered = [t.filter("id is not null and vector is not null").select(F.col("id").cast("long").alias("id"), "vector") for t in (queries, candidates)]
    # Queries are few for each input part, so they are dealt out anew to fill their blocks.
    blocks = max(1, -(-numbered[0].count() // QUERIES_A_BLOCK))
    asked = persisted(packed(numbered[0].repartition(blocks), scale, QUERIES_A_BLOCK).withColumn("block", F.monotonically_increasing_id()))
    tiles = persisted(packed(numbered[1], scale))
    lengths = [t.agg(F.max("longest")).first()[0] or 0.0 for t in (asked, tiles)]
    reach = int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1  # no score is larger, nor smaller than its negative
    places = F.explode(F.sequence(F.lit(0), (F.length("ids") / 8).cast("int") - 1))
    ranges = asked.select("block", places.alias("place"), F.lit(-reach).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))

    def met(ranges: DataFrame) -> DataFrame:
        lows = ranges.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "low")))["low"].alias("low"))
        ready = asked.join(lows, "block").select("block", "low", F.struct("ids", "width", "matrix", "longest").alias("query"))
        # The stated queries against all rows, as pairs of blocks.
        return tiles.select(F.struct(*tiles.columns).alias("tile")).crossJoin(ready)

    width = 2 * reach + 1
    while width > 1:
        step = -(-width // BINS)
        ranges = persisted(_narrowed(ranges, _histograms(met(ranges), k, width, step), step))
        width = step
    first = Window.partitionBy("block", "place").orderBy(F.desc("score"), "id")
    ranked = _best(met(ranges), k).withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, against all vectors."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).toDF("id", "vector")
    return top_matches(vectors.filter("id % 50 = 0"), vectors).withColumnRenamed("id", "vec_id")
