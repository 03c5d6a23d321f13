"""The study view every reading-room query starts from.

``study_view`` adds to each stored prediction its ingest time (from the
object id), the decoded findings and the worklist reading of its first
finding.  It is a narrow projection, so it runs map-side in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxtriage.functions import labels as L
from cxtriage.functions.timecols import ingest_time


def with_ingest_time(preds: DataFrame) -> DataFrame:
    return preds.withColumn("ingested_at", ingest_time(F.col("object_id")))


def study_view(preds: DataFrame) -> DataFrame:
    """Add ingested_at, _findings, label_status and the primary finding columns."""
    text = F.col("predicted_label")
    out = with_ingest_time(preds).withColumn("_findings", L.decode_findings(text))
    dec = F.col("_findings")
    return out.withColumns(
        {
            "label_status": L.label_status(text, dec),
            "severity_level": L.primary_level(text, dec),
            "disease": L.primary_disease(text, dec),
            "probability": L.primary_probability(dec),
        }
    )


def newest_first():
    """Order of study listings: ingested_at desc (nulls last), object_id desc."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("object_id").desc()]


def oldest_first():
    return [F.col("ingested_at").asc_nulls_last(), F.col("object_id").asc()]


def curated_study_view(curated: DataFrame) -> DataFrame:
    """The study view read from the curated table instead of raw labels.

    The curated table holds the decoded first finding and label format as
    typed columns, so reports that start here skip JSON decoding entirely,
    and its ``ingest_date`` partitions prune date-bounded reports.  The
    worklist reading of the first finding is derived from those columns.
    """
    status = F.col("label_status")
    decodable = status.isin("array", "object")
    lvl = F.coalesce(F.col("primary_level"), F.lit(0))
    return curated.select(
        "object_id", "ingested_at", "ingest_date", "patient_id", "patient_name", "examined", "label_status",
        F.when(decodable, F.when(lvl == -1, F.lit(0)).otherwise(lvl)).otherwise(F.lit(0)).alias("severity_level"),
        F.when(status == "null", F.lit(None).cast("string"))
        .when(status == "invalid", F.lit("Error"))
        .when(status == "empty", F.lit("No Finding"))
        .otherwise(F.coalesce(F.col("primary_disease"), F.lit("Unknown")))
        .alias("disease"),
        F.when(decodable, F.coalesce(F.col("primary_probability"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("probability"),
    )
