"""Current examined state of every study, maintained from the stream of mark-examined requests.

A streaming aggregation keeps, per object_id, the winning change
(``max(struct(changed_at, change_id, examined))``: the latest changed_at,
then the highest change_id, whatever the arrival order) and the number of
changes.  In update mode each micro-batch emits the keys it changed; they
are written to the batch's own folder, so a replayed batch overwrites
itself.  The current state is the row of the highest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def examined_updates(changes: DataFrame) -> DataFrame:
    """Streaming aggregate of the change log per object_id (state: one row per study)."""
    return changes.groupBy("object_id").agg(
        F.max(F.struct("changed_at", "change_id", "examined")).alias("w"),
        F.count(F.lit(1)).alias("changes"),
    )


def start_examined_state(changes: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    w = examined_updates(changes).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def current_state(spark: SparkSession, out_path: str) -> DataFrame:
    """Current state per object_id from the update log: examined, examined_at, changes."""
    log = spark.read.parquet(out_path)
    latest = log.groupBy("object_id").agg(F.max_by(F.struct("w", "changes"), F.col("batch_id")).alias("s"))
    return latest.select(
        "object_id",
        F.col("s.w.examined").alias("examined"),
        F.when(F.col("s.w.examined"), F.col("s.w.changed_at")).alias("examined_at"),
        F.col("s.changes").alias("changes"),
    )
