"""Examined-state jobs over the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cxtriage.operators import examined, storage
from cxtriage.sources.tables import read_examined_changes, read_predictions


def mark_examined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of applying every mark-examined request: updated, unchanged or not_found.

    The next store version is ``examined.examined_store_version``; write it
    to a new path with ``cxtriage.operators.storage.write_new_version``.
    """
    return examined.mark_examined(
        read_predictions(spark, data_dir, ["object_id", "examined"]), read_examined_changes(spark, data_dir)
    )


def run_mark_examined(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Apply the change log: write the next store version to ``out_path`` and return the outcomes.

    The store is compacted into a new path; the path being read is never
    overwritten.
    """
    preds = read_predictions(spark, data_dir)
    changes = read_examined_changes(spark, data_dir)
    storage.write_new_version(examined.examined_store_version(preds, changes), out_path)
    return examined.mark_examined(preds.select("object_id", "examined"), changes)
