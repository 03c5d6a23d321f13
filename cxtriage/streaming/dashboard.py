"""Live dashboard: caseload statistics kept current as predictions arrive.

The stream keeps the small shared aggregate of the dashboards (one row per
primary level, disease and decodable flag) in state and, every trigger,
writes the whole aggregate as a snapshot into the batch's own folder.
Readers take the newest snapshot and derive the long-form statistics from
it.  The state never grows with the number of studies.

Arrivals of the last 24 hours fall as time passes, even when nothing new
arrives, so each reading counts them in the store for its own clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cxtriage.functions import labels as L
from cxtriage.functions.timecols import as_of_literal, ingest_time, object_id_range
from cxtriage.operators import stats

REFRESH = "5 seconds"

COUNTS_SCHEMA = "level int, disease string, decodable boolean, recent boolean, n bigint"
RECENT = dt.timedelta(hours=24)


def dashboard_counts(preds: DataFrame) -> DataFrame:
    """Streaming form of ``stats.dashboard_base``."""
    v = preds.select(L.decode_findings(F.col("predicted_label")).alias("_findings"))
    return stats.dashboard_base(v, shared=False)


def start_live_dashboard(preds: DataFrame, out_path: str, checkpoint: str,
                         trigger: str | None = REFRESH) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    w = dashboard_counts(preds).writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def latest_snapshot(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete aggregate written by the stream."""
    snaps = spark.read.parquet(out_path)
    newest = snaps.agg(F.max("batch_id")).scalar()
    return snaps.filter(F.col("batch_id") == newest).drop("batch_id", "batch")


def recent_arrivals(preds: DataFrame, as_of: str) -> DataFrame:
    """The number of studies that arrived in the 24 hours up to ``as_of``, both ends included.

    The times are also stated on the object id, so the scan reads about one day of the store.
    """
    end = dt.datetime.fromisoformat(as_of)
    start, after = str(end - RECENT), str(end + dt.timedelta(seconds=1))
    arrived = ingest_time(F.col("object_id"))
    recent = preds.filter(object_id_range(F.col("object_id"), start, after)).filter(
        arrived.between(as_of_literal(start), as_of_literal(as_of))
    )
    return recent.agg(*stats.long_form("recent_24h", F.lit(None), F.count(F.lit(1))))


def dashboard_from_counts(spark: SparkSession, counts: DataFrame, preds: DataFrame, as_of: str) -> DataFrame:
    """Long-form statistics from the stream's aggregate, with recent arrivals counted in ``preds`` as of ``as_of``."""
    kept = stats.dashboard_stats(spark, counts).filter(F.col("metric") != "recent_24h")
    return kept.unionByName(recent_arrivals(preds, as_of))


def dashboard_from_snapshot(spark: SparkSession, out_path: str, preds: DataFrame, as_of: str) -> DataFrame:
    return dashboard_from_counts(spark, latest_snapshot(spark, out_path), preds, as_of)
