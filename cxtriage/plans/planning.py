"""What-if and history reports: thresholds, waiting studies by the hour, lost images, the registry after all requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cxtriage.functions.timecols import iso_local_text, local_text_to_timestamp
from cxtriage.operators import messages as M
from cxtriage.operators.examined import stored_examined_at
from cxtriage.operators.findings import attach_slot_info
from cxtriage.operators.registry import REGISTRY_COLUMNS
from cxtriage.operators.storage import write_new_version
from cxtriage.operators.studies import study_view
from cxtriage.sources.tables import (
    read_examined_changes,
    read_model_labels,
    read_patients,
    read_predictions,
    read_severity_catalog_table,
    read_table,
)

LEVELS = range(5)
THRESHOLDS = range(50, 95, 5)
THRESHOLD_IN_USE = 65
FIRST_HOUR, LAST_HOUR = "2025-01-01 01:00:00", "2025-04-01 00:00:00"


def _highest_at(level: int) -> Column:
    """The highest probability of a disease of this severity, or null."""
    diseases = F.filter("slot_info", lambda s: (s["severity_level"] == level) & (s["label"] != ""))
    probability = F.transform(diseases, lambda s: F.get(F.col("probs"), s["slot"]).cast("double"))
    return F.array_max(F.filter(probability, lambda p: ~F.isnan(p)))


def _level_at(threshold: int) -> Column:
    level = F.lit(0)
    for severity in LEVELS[1:]:
        level = F.when(F.col(f"p{severity}") >= threshold / 100, severity).otherwise(level)
    return level


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per severity level at each finding threshold, and how many of them have another level at the one in use.

    An image's level depends only on the highest probability among the diseases
    of each severity, so four numbers an image are enough for all thresholds.
    """
    scores = read_table(spark, data_dir, "score_vectors", ["image_path", "scored_at", "model_version", "probs", "error"])
    usable = scores.filter("probs is not null and error is null")
    graded = attach_slot_info(usable, read_model_labels(spark, data_dir), read_severity_catalog_table(spark, data_dir))
    highest = [f"p{level}" for level in LEVELS[1:]]
    each = graded.select("image_path", "scored_at", *(_highest_at(level).alias(f"p{level}") for level in LEVELS[1:]))
    # Scorings of one image at the same time count together.
    scored = each.groupBy("image_path", "scored_at").agg(*(F.max(p).alias(p) for p in highest))
    images = scored.groupBy("image_path").agg(F.max_by(F.struct(*highest), "scored_at").alias("latest")).select("latest.*")
    levels = images.select(
        _level_at(THRESHOLD_IN_USE).alias("now"),
        F.explode(F.array(*(F.struct(F.lit(t).alias("threshold_percent"), _level_at(t).alias("severity_level")) for t in THRESHOLDS))).alias("at"),
    )
    counts = levels.groupBy("at.threshold_percent", "at.severity_level").agg(
        F.count("*").alias("images"), F.count_if(F.col("now") != F.col("at.severity_level")).alias("moved_in")
    )
    every = spark.range(len(THRESHOLDS) * len(LEVELS)).select(
        (THRESHOLDS.start + THRESHOLDS.step * F.floor(F.col("id") / len(LEVELS))).cast("int").alias("threshold_percent"),
        (F.col("id") % len(LEVELS)).cast("int").alias("severity_level"),
    )
    return every.join(counts, ["threshold_percent", "severity_level"], "left").fillna(0, ["images", "moved_in"])


def _full_hour(ts: Column) -> Column:
    """The first full hour at or after a time, in hours since 1970."""
    return F.ceil(F.unix_micros(ts).cast("decimal(20)") / 3_600_000_000).cast("long")


def queue_history(spark: SparkSession, data_dir: str, first: str = FIRST_HOUR, last: str = LAST_HOUR) -> DataFrame:
    """Studies waiting for examination at every full hour, by severity level.

    Studies are never counted hour by hour: each arrival and each change of
    state adds or takes one from its hour on, and the sums of those steps are
    added up over the hours.
    """
    changes = read_examined_changes(spark, data_dir)
    preds = read_predictions(spark, data_dir, ["object_id", "predicted_label", "examined", "examined_at"])
    changed = changes.select("object_id").distinct().withColumn("changed", F.lit(True))
    studies = study_view(preds).filter("ingested_at is not null").join(changed, "object_id", "left")
    studies = studies.select("object_id", "ingested_at", "severity_level", "examined", stored_examined_at(F.col("examined_at")).alias("since"), "changed")

    def steps(rows: DataFrame, at: Column, step: Column | int) -> DataFrame:
        """A study counts from its arrival on, so earlier changes take effect then."""
        return rows.select("severity_level", _full_hour(F.greatest("ingested_at", at)).alias("hour"), F.lit(step).cast("long").alias("step"))

    stored_only = F.col("changed").isNull() & F.coalesce("examined", F.lit(False))
    waits = ~F.coalesce("examined", F.lit(False))
    before = F.lag(waits, 1, True).over(Window.partitionBy("object_id").orderBy("changed_at", "change_id"))
    turns = changes.select("object_id", "changed_at", (waits.cast("int") - before.cast("int")).alias("turn")).filter("turn != 0")
    moves = (
        steps(studies.filter(~(stored_only & F.col("since").isNull())), F.col("ingested_at"), 1)
        .unionByName(steps(studies.filter(stored_only & F.col("since").isNotNull()), F.col("since"), -1))
        .unionByName(steps(studies.drop("examined").join(turns, "object_id"), F.col("changed_at"), F.col("turn")))
    )
    start, end = (int(dt.datetime.fromisoformat(t).replace(tzinfo=dt.UTC).timestamp()) // 3600 for t in (first, last))
    sums = moves.groupBy("severity_level", F.greatest("hour", F.lit(start)).alias("hour")).agg(F.sum("step").alias("step"))
    hours = spark.range(start, end + 1).select(F.col("id").alias("hour"), F.explode(F.lit(list(LEVELS))).alias("severity_level"))
    until_now = Window.partitionBy("severity_level").orderBy("hour")  # one small row an hour
    return hours.join(sums, ["severity_level", "hour"], "left").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "severity_level",
        F.coalesce(F.sum("step").over(until_now), F.lit(0)).cast("long").alias("waiting"),
    )


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored images against the study messages sent for them: unpublished, lost, or filed under several patients."""
    sent = M.parse_messages(read_table(spark, data_dir, "arrival_messages", ["broker_ts", "value"])).select(
        F.nullif("image_path", F.lit("")).alias("image_path"), F.nullif("patient_id", F.lit("")).alias("patient_id"), "broker_ts"
    )
    records = sent.groupBy("image_path").agg(
        F.count("*").alias("records"), F.count_distinct("patient_id").alias("patients"), F.min("broker_ts").alias("first_sent")
    )
    images = read_table(spark, data_dir, "arrival_images", ["path"]).distinct()
    both = records.join(images, F.col("image_path") == F.col("path"), "full").fillna(0, ["records", "patients"])
    path, stored = F.coalesce("image_path", "path"), F.col("path").isNotNull()
    status = (
        F.when(path.isNull(), "no_path").when(~stored, "lost").when(F.col("records") == 0, "unpublished").when(F.col("patients") > 1, "conflict")
    )
    return both.select(path.alias("image_path"), status.otherwise("ok").alias("status"), stored.alias("stored"), "records", "patients", "first_sent")


def run_intake_reconciliation(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the paths of unpublished images, to be sent again."""
    write_new_version(intake_reconciliation(spark, data_dir).filter("status = 'unpublished'").select("image_path"), out_path)


def registry_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient registry after all create and delete requests, as if applied one after another in time order.

    Only an id's last delete matters: it empties the id, and the first valid
    create after it fills it again.  Without a delete the first valid create
    counts where the id isn't registered.  So no id's requests are replayed.
    """
    requests, patients = read_table(spark, data_dir, "registry_requests"), read_patients(spark, data_dir)
    when = F.struct("received_at", "request_id")
    deleted = requests.filter("action = 'delete' and patient_id is not null").groupBy("patient_id").agg(F.max(when).alias("deleted"))
    valid = F.expr(
        "action = 'create' and patient_id != '' and patient_name != '' and coalesce(patient_age between 0 and 150, true)"
        " and coalesce(patient_sex in ('M', 'F', ''), true)"
    )
    details = [c for c in REGISTRY_COLUMNS if c not in ("patient_id", "created_at")]
    late = requests.filter(valid).join(deleted, "patient_id", "left").filter(F.col("deleted").isNull() | (when > F.col("deleted")))
    first = late.groupBy("patient_id").agg(F.min(F.struct("received_at", "request_id", *details)).alias("made"), F.max("deleted").alias("deleted"))
    registered = patients.select("patient_id").distinct().withColumn("registered", F.lit(True))
    added = first.join(registered, "patient_id", "left").filter("deleted is not null or registered is null")
    kept = patients.join(deleted, "patient_id", "left_anti")
    return kept.select(
        "patient_id", *details, local_text_to_timestamp(F.col("created_at")).alias("created_at"), F.lit(None).cast("long").alias("created_by")
    ).unionByName(
        added.select("patient_id", *(f"made.{c}" for c in details), F.col("made.received_at").alias("created_at"), F.col("made.request_id").alias("created_by"))
    )


def run_registry_after_requests(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the resulting registry as a new version; studies are not touched, whoever was deleted."""
    after = registry_after_requests(spark, data_dir)
    write_new_version(after.withColumn("created_at", iso_local_text(F.col("created_at"))).select(*REGISTRY_COLUMNS), out_path)
