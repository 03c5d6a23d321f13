"""Examined state of studies.

The prediction store carries an ``examined`` flag and an ``examined_at``
text set in place.  Mark-examined requests arrive as an append-only change
log; the current state of a study is its latest change (by ``changed_at``,
then ``change_id``), falling back to the stored value when it has none.
Resolving on read keeps the files immutable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxtriage.functions.timecols import utc_text_to_timestamp


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per object_id: the winning change and the number of changes.

    ``max(struct(changed_at, change_id, examined))`` is a partial aggregate,
    so a study with many changes never lands whole in one task.
    """
    agg = changes.groupBy("object_id").agg(
        F.max(F.struct("changed_at", "change_id", "examined")).alias("w"),
        F.count(F.lit(1)).alias("changes"),
    )
    return agg.select(
        "object_id",
        F.col("w.examined").alias("examined"),
        F.when(F.col("w.examined"), F.col("w.changed_at")).alias("examined_at"),
        F.col("w.changed_at").alias("changed_at"),
        "changes",
    )


def stored_examined_at(text):
    """The store's naive ISO UTC ``examined_at`` text as a timestamp."""
    return utc_text_to_timestamp(text)


def apply_examined(preds: DataFrame, changes: DataFrame, keep_time: bool = False) -> DataFrame:
    """Replace ``examined`` (and optionally ``examined_at``) by the current state.

    ``examined`` = the latest change, else the stored value, null as false.
    ``examined_at`` = time of the latest change when it is true, null when it
    is false, and the stored time when the study has no change.
    """
    cur = latest_changes(changes).select(
        "object_id", F.col("examined").alias("_chg_examined"), F.col("examined_at").alias("_chg_at")
    )
    joined = preds.join(cur, "object_id", "left")
    has_change = F.col("_chg_examined").isNotNull()
    out = joined.withColumn(
        "examined", F.when(has_change, F.col("_chg_examined")).otherwise(F.coalesce(F.col("examined"), F.lit(False)))
    )
    if keep_time:
        out = out.withColumn(
            "examined_at",
            F.when(has_change, F.col("_chg_at")).otherwise(stored_examined_at(F.col("examined_at"))),
        )
    return out.drop("_chg_examined", "_chg_at")


def mark_examined(preds: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of applying the change log: one row per changed object_id.

    status: 'not_found' (no such study), 'unchanged' (stored state, null as
    false, already equals the winning value) or 'updated'.
    """
    win = latest_changes(changes)
    stored = preds.select("object_id", F.coalesce(F.col("examined"), F.lit(False)).alias("_stored"))
    j = win.join(stored, "object_id", "left")
    status = (
        F.when(F.col("_stored").isNull(), F.lit("not_found"))
        .when(F.col("_stored") == F.col("examined"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select("object_id", "examined", "examined_at", status.alias("status"))


def examined_store_version(preds: DataFrame, changes: DataFrame) -> DataFrame:
    """The prediction store with the change log applied (the next store version).

    ``examined_at`` is written back as naive ISO UTC text, as the store keeps it.
    """
    cur = latest_changes(changes).select(
        "object_id", F.col("examined").alias("_e"), F.col("examined_at").alias("_at")
    )
    j = preds.join(cur, "object_id", "left")
    has = F.col("_e").isNotNull()
    return j.withColumns(
        {
            "examined": F.when(has, F.col("_e")).otherwise(F.col("examined")),
            "examined_at": F.when(
                has, F.date_format(F.col("_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            ).otherwise(F.col("examined_at")),
        }
    ).drop("_e", "_at")
