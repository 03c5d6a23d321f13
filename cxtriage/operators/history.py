"""Studies of a patient in time order, without gathering a patient in one task.

One patient id can hold a large share of all studies.  A history is therefore
cut into chunks of one arrival hour: windows order the studies inside a chunk,
and only one row per chunk (its last study) is ordered per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = ["patient_id", "_hour", "_id_part"]


def _chunked(studies: DataFrame) -> DataFrame:
    """Add the chunk columns; studies without a time are chunked by the start of their id."""
    ts = F.col("ingested_at")
    return studies.withColumns(
        {
            "_hour": F.coalesce(F.floor(F.unix_seconds(ts) / 3600), F.lit(-1)),
            "_id_part": F.when(ts.isNull(), F.substring("object_id", 1, 8)).otherwise(F.lit("")),
        }
    )


def history_positions(studies: DataFrame, patients: DataFrame) -> DataFrame:
    """Studies of the given patients with their 1-based ``position``, newest first.

    Studies without a time come last; equal times are ordered by object id
    descending.  ``patients`` may repeat an id.
    """
    in_chunk = Window.partitionBy(*CHUNK).orderBy(F.col("ingested_at").desc_nulls_last(), F.col("object_id").desc())
    placed = _chunked(studies).withColumns(
        {"_rank": F.row_number().over(in_chunk), "_last": F.lead("object_id").over(in_chunk).isNull()}
    )
    newer = Window.partitionBy("patient_id").orderBy(F.col("_hour").desc(), F.col("_id_part").desc())
    sizes = placed.filter("_last").select(*CHUNK, F.col("_rank").cast("long").alias("_n"))
    starts = sizes.join(patients.select("patient_id").distinct(), "patient_id", "left_semi").select(
        *CHUNK,
        F.coalesce(F.sum("_n").over(newer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
    )
    out = placed.join(starts, CHUNK).withColumn("position", F.col("_start") + F.col("_rank"))
    return out.drop("_hour", "_id_part", "_rank", "_last", "_start")


def with_previous(studies: DataFrame) -> DataFrame:
    """Add ``previous``: the whole row of the same patient's study just before, null for the first.

    Every study needs a patient id and a time; equal times are ordered by object id.
    """
    in_chunk = Window.partitionBy(*CHUNK).orderBy("ingested_at", "object_id")
    # Rows travel as one struct, so both readings below need the same columns and can share one shuffle.
    packed = _chunked(studies.withColumn("_row", F.struct(*studies.columns)))
    linked = packed.select(
        *CHUNK, "_row", F.lag("_row").over(in_chunk).alias("_before"), F.lead("object_id").over(in_chunk).isNull().alias("_last")
    )
    by_hour = Window.partitionBy("patient_id").orderBy("_hour")
    ends = linked.filter("_last").select(*CHUNK, F.lag("_row").over(by_hour).alias("_earlier"))
    return linked.join(ends, CHUNK).select("_row.*", F.coalesce("_before", "_earlier").alias("previous"))
