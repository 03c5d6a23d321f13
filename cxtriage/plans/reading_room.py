"""Reading-room jobs: worklists, study listings and lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.functions import labels as L
from cxtriage.functions.names import contains_text
from cxtriage.functions.timecols import as_of_literal
from cxtriage.operators.curation import curated_studies
from cxtriage.operators.examined import apply_examined
from cxtriage.operators.joins import spread_null_key
from cxtriage.operators.nameindex import search_name_index, write_name_index
from cxtriage.operators.paging import numbered, page
from cxtriage.operators.storage import write_curated
from cxtriage.operators.studies import curated_study_view, newest_first, study_view, with_ingest_time
from cxtriage.operators.worklist import priority_order, priority_queue, severity_queue, with_priority
from cxtriage.plans.studies import STORE_COLUMNS
from cxtriage.session import shared_work_dir
from cxtriage.sources.tables import read_examined_changes, read_patients, read_predictions

# Clock of the reading-room reports (UTC).
AS_OF = "2025-04-01 00:00:00"

WORKLIST_COLUMNS = ["object_id", "patient_id", "patient_name", "ingested_at", "predicted_label", "examined"]


def _studies_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study view with the current examined state applied."""
    preds = read_predictions(spark, data_dir, WORKLIST_COLUMNS[:2] + ["patient_name", "predicted_label", "examined"])
    return apply_examined(study_view(preds), read_examined_changes(spark, data_dir))


def priority_worklist(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                      limit: int = 100) -> DataFrame:
    """Who should be seen next: the first ``limit`` studies of the worklist.

    Unexamined first, then priority score (severity x 10 + half the hours
    waiting) descending, then oldest first.  Optional local dates (UTC+7)
    bound the arrival time.
    """
    q = priority_queue(_studies_with_state(spark, data_dir), AS_OF, start, end, "desc", limit, id_col="object_id")
    return q.select(
        "position", "object_id", "patient_id", "patient_name", "disease", "severity_level", "probability",
        "examined", "hours_waiting", "priority_score",
    )


# The reading room's usual date filter: the last local week of the data.
LAST_WEEK = ("2025-03-25", "2025-03-31")


def priority_worklist_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worklist over studies that arrived in the last local week (UTC+7 days, both ends included).

    The bounds are also stated on the object id, so the scan skips data
    outside the week by its Parquet statistics.
    """
    return priority_worklist(spark, data_dir, *LAST_WEEK)


def priority_worklist_from_curated(spark: SparkSession, curated_path: str, start: str | None = None,
                                   end: str | None = None, limit: int = 100) -> DataFrame:
    """The worklist from the curated study table (written by ``run_curate_predictions``).

    Labels were decoded once at curation, so this reads a few typed columns;
    local date bounds also select ``ingest_date`` partitions (one day of
    margin on each side, then the exact bound on the time).
    """
    import datetime as _dt

    curated = spark.read.parquet(curated_path)
    if start:
        curated = curated.filter(F.col("ingest_date") >= F.lit(_dt.date.fromisoformat(start) - _dt.timedelta(days=1)))
    if end:
        curated = curated.filter(F.col("ingest_date") <= F.lit(_dt.date.fromisoformat(end) + _dt.timedelta(days=1)))
    q = priority_queue(curated_study_view(curated), AS_OF, start, end, "desc", limit, id_col="object_id")
    return q.select(
        "position", "object_id", "patient_id", "patient_name", "disease", "severity_level", "probability",
        "examined", "hours_waiting", "priority_score",
    )


CURATED_AT = "2025-03-25 00:00:00"


def worklist_curated(spark: SparkSession, data_dir: str, curated_at: str = CURATED_AT, direction: str = "desc") -> DataFrame:
    """The whole worklist, ranked from the curated study table with everything since ``curated_at`` applied.

    The curated table, written to the shared work folder, holds the studies and
    examined changes up to that time; only labels of later studies are decoded
    after it.  The rows do not depend on the time of curation.
    """
    cut = as_of_literal(curated_at)
    changes = read_examined_changes(spark, data_dir)
    earlier, later = changes.filter(F.col("changed_at") < cut), changes.filter(F.col("changed_at") >= cut)
    preds = with_ingest_time(read_predictions(spark, data_dir, STORE_COLUMNS))
    is_new = F.coalesce(F.col("ingested_at") >= cut, F.lit(False))

    path = f"{shared_work_dir(spark)}/cxtriage/curated/{uuid.uuid4().hex}"
    old = apply_examined(study_view(preds.filter(~is_new)), earlier, keep_time=True)
    write_curated(curated_studies(old), path)

    columns = ["object_id", "ingested_at", "patient_id", "patient_name", "disease", "severity_level", "examined"]
    ranked = curated_study_view(spark.read.parquet(path)).select(*columns)
    new = apply_examined(study_view(preds.filter(is_new)), earlier).select(*columns)
    current = apply_examined(ranked.unionByName(new), later)
    return numbered(with_priority(current, AS_OF), priority_order(direction), position_type="long").select(
        "position", "object_id", "patient_id", "patient_name", "disease", "severity_level", "examined",
        "hours_waiting", "priority_score",
    )


SEVERITY_WORKLIST_LEVEL = 4


def severity_worklist(spark: SparkSession, data_dir: str, level: int = SEVERITY_WORKLIST_LEVEL, limit: int = 50,
                      skip: int = 0) -> DataFrame:
    """One primary severity level's worklist page, with the total before paging."""
    preds = read_predictions(spark, data_dir, ["object_id", "patient_id", "patient_name", "predicted_label", "examined"])
    v = with_ingest_time(preds).withColumn("_findings", L.decode_findings(F.col("predicted_label")))
    first = L.first_finding(F.col("_findings"))
    v = v.withColumns(
        {
            "first_level": first["severity_level"],
            "disease": first["disease"],
            "probability": first["probability"],
        }
    )
    v = apply_examined(v, read_examined_changes(spark, data_dir))
    q = severity_queue(v, level, AS_OF, limit, skip)
    return q.select(
        "position", "object_id", "patient_id", "patient_name", "disease", "probability", "examined",
        "hours_waiting", "priority_score", "total",
    )


RECENT_LIMIT = 10


def recent_studies(spark: SparkSession, data_dir: str, limit: int = RECENT_LIMIT, skip: int = 0) -> DataFrame:
    """The newest studies page, with the overall number of stored studies."""
    preds = read_predictions(spark, data_dir, ["object_id", "image_index", "patient_id", "patient_name", "predicted_label"])
    total = preds.agg(F.count(F.lit(1))).scalar()
    p = page(with_ingest_time(preds), newest_first(), limit, skip)
    return p.select(
        "position", "object_id", "ingested_at", "image_index", "patient_id", "patient_name", "predicted_label",
        total.alias("total"),
    )


BUSIEST_PATIENT = "PQA00000001"


def studies_by_patient(spark: SparkSession, data_dir: str, patient_id: str = BUSIEST_PATIENT) -> DataFrame:
    """Every study of one patient id, newest first (exact id match, no limit)."""
    preds = read_predictions(spark, data_dir, ["object_id", "image_index", "patient_id", "patient_name", "predicted_label"])
    mine = with_ingest_time(preds.filter(F.col("patient_id") == F.lit(patient_id)))
    return numbered(mine, newest_first()).select(
        "position", "object_id", "ingested_at", "image_index", "patient_name", "predicted_label"
    )


def study_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each image index resolved to its oldest stored study, with its study count."""
    preds = with_ingest_time(
        read_predictions(spark, data_dir, ["object_id", "image_index", "patient_id", "predicted_label"])
    ).filter(F.col("image_index").isNotNull())
    packed = F.struct(
        F.col("ingested_at").isNull().alias("_null_ts"), "ingested_at", "object_id", "patient_id", "predicted_label"
    )
    agg = preds.groupBy("image_index").agg(F.min(packed).alias("s"), F.count(F.lit(1)).alias("studies"))
    return agg.select(
        "image_index", "s.object_id", "s.ingested_at", "s.patient_id", "s.predicted_label", "studies"
    )


HIGH_RISK_LEVEL = 3
HIGH_RISK_LIMIT = 20


def high_risk_studies(spark: SparkSession, data_dir: str, level: int = HIGH_RISK_LEVEL,
                      limit: int = HIGH_RISK_LIMIT) -> DataFrame:
    """Newest studies with any finding, in any position, at or above ``level``."""
    preds = read_predictions(spark, data_dir, ["object_id", "patient_id", "patient_name", "predicted_label"])
    v = with_ingest_time(preds).withColumn("_findings", L.decode_findings(F.col("predicted_label")))
    hits = v.filter(L.any_at_or_above(F.col("_findings"), level)).withColumn("max_level", L.max_level(F.col("_findings")))
    p = page(hits, newest_first(), limit)
    # The page holds at most ``limit`` rows, so counting it in one window is cheap.
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return p.select("position", "object_id", "ingested_at", "patient_id", "patient_name", "max_level",
                    total.alias("total"))


NAME_SEARCH_TEXT = " trần thị "


def name_search(spark: SparkSession, data_dir: str, text: str = NAME_SEARCH_TEXT) -> DataFrame:
    """Studies whose own patient name, or whose patient's registry name, contains ``text``.

    The text is trimmed, matched literally and case-insensitively.  A study
    found both ways appears once.  Newest first, no limit.
    """
    needle = text.strip()
    preds = with_ingest_time(read_predictions(spark, data_dir, ["object_id", "patient_id", "patient_name"]))
    registry_hits = (
        read_patients(spark, data_dir, ["patient_id", "patient_name"])
        .filter(contains_text(F.col("patient_name"), needle))
        .select(F.col("patient_id").alias("_reg_id"))
        .distinct()
    )
    # Name searches match few registry rows: broadcast them when the count
    # proves it, else let the planner shuffle (AQE splits a hot patient id).
    key = spread_null_key(F.col("patient_id"), F.col("object_id"))
    joined = preds.join(registry_hits, key == F.col("_reg_id"), "left")
    hits = joined.filter(contains_text(F.col("patient_name"), needle) | F.col("_reg_id").isNotNull()).drop("_reg_id")
    return numbered(hits, newest_first()).select("position", "object_id", "patient_id", "patient_name", "ingested_at")


def run_name_index(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write an index of all studies by parts of their patients' names to the fresh folder ``out_path``."""
    preds = with_ingest_time(read_predictions(spark, data_dir, ["object_id", "patient_id", "patient_name"]))
    write_name_index(preds, read_patients(spark, data_dir, ["patient_id", "patient_name"]), out_path)


def indexed_name_search(spark: SparkSession, data_dir: str, text: str = NAME_SEARCH_TEXT) -> DataFrame:
    """The studies that ``name_search`` finds, by an index that is written first.

    To search more than once, write the index with ``run_name_index`` and call ``search_name_index`` on it.
    """
    path = f"{shared_work_dir(spark)}/cxtriage/names/{uuid.uuid4().hex}"
    run_name_index(spark, data_dir, path)
    hits = search_name_index(spark, path, text.strip())
    return numbered(hits, newest_first()).select("position", "object_id", "patient_id", "patient_name", "ingested_at")
