"""Worklists: who should be seen next.

The score of a study is ``severity * 10 + hours_waiting * 0.5`` (one level
equals 20 hours of waiting).  Unexamined studies always come first.  Pages
are top-k selections, never full sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxtriage.functions.timecols import (
    as_of_literal,
    filter_date_range,
    hours_waiting,
    priority_score,
    wait_seconds,
)
from cxtriage.operators.paging import page


def with_priority(studies: DataFrame, as_of: str, level_col: str = "severity_level") -> DataFrame:
    """Add hours_waiting and priority_score for the clock ``as_of`` (UTC)."""
    w = wait_seconds(F.col("ingested_at"), as_of_literal(as_of))
    return studies.withColumn("_wait_s", w).withColumns(
        {
            "hours_waiting": hours_waiting(F.col("_wait_s")),
            "priority_score": priority_score(F.col(level_col), F.col("_wait_s")),
        }
    ).drop("_wait_s")


def priority_order(direction: str = "desc") -> list:
    """Unexamined first in both directions, then score, then oldest first."""
    score = F.col("priority_score").desc() if direction == "desc" else F.col("priority_score").asc()
    return [F.col("examined").asc(), score, F.col("ingested_at").asc_nulls_last(), F.col("object_id").asc()]


def priority_queue(
    studies: DataFrame,
    as_of: str,
    start: str | None = None,
    end: str | None = None,
    direction: str = "desc",
    limit: int = 100,
    id_col: str | None = None,
) -> DataFrame:
    """The worklist page: studies with examined state, ranked by priority.

    ``studies`` needs ingested_at, severity_level and examined.  Optional
    local dates bound ingested_at to [start, end + 1 day).  When ingested_at
    was decoded from an object id, pass its column as ``id_col`` so the
    bounds also prune the scan.
    """
    scoped = filter_date_range(studies, "ingested_at", start, end, id_col=id_col)
    return page(with_priority(scoped, as_of), priority_order(direction), limit)


def severity_queue(studies: DataFrame, level: int, as_of: str, limit: int = 50, skip: int = 0) -> DataFrame:
    """One primary severity level, unexamined first, score desc, newest first on ties.

    ``studies`` needs the raw first-finding level in ``first_level``; '[]',
    undecodable labels and findings without a level never qualify.  The
    page carries ``total``, the number of qualifying studies.
    """
    qualifying = studies.filter(F.col("first_level") == F.lit(level))
    total = qualifying.agg(F.count(F.lit(1))).scalar()
    scored = with_priority(qualifying.withColumn("_lvl", F.lit(level)), as_of, "_lvl").drop("_lvl")
    order = [
        F.col("examined").asc(),
        F.col("priority_score").desc(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("object_id").desc(),
    ]
    return page(scored, order, limit, skip).withColumn("total", total)
