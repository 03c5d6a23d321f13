"""Top-k pages with a 1-based position column.

``orderBy(...).offset(skip).limit(n)`` is planned as a per-partition top-k
followed by a merge of at most ``skip + n`` rows, so a page never sorts the
whole table.  The position is numbered after the limit, on the page alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cxtriage.operators.joins import materialize


def page(df: DataFrame, order: list, limit: int, skip: int = 0, position: str = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of ``df`` in ``order``, with their position."""
    top = df.orderBy(*order).limit(skip + limit)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.filter(F.col(position) > skip) if skip else numbered


def numbered(df: DataFrame, order: list, position: str = "position", position_type: str = "int") -> DataFrame:
    """The whole of ``df`` in ``order`` with a 1-based position.

    ``order`` must end with a unique key so the order is total.  The sort
    range-partitions the rows; inside a sorted partition
    ``monotonically_increasing_id`` counts rows in order.  The sorted rows
    are written once, with their partition id and in-partition counter, to
    the shared work folder: later steps then read fixed numbers, whatever
    partitioning adaptive execution picks for them.  Per-partition counts
    (one small row per partition) are summed into offsets.  No step gathers
    the rows in one task.  Orders of more than two billion rows need the
    ``position_type`` long.
    """
    sorted_ = materialize(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        ),
        max_files=None,
    )
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition of the sort: bounded by the partition count.
    out = sorted_.join(F.broadcast(offsets), "_pid")
    local_rank = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    return out.withColumn(position, (F.col("_off") + local_rank).cast(position_type)).drop("_pid", "_mid", "_off")
