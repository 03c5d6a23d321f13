"""The patient registry: lookups, counts, profiles and set-based mutations.

Single-record writes of the service become set transforms here: a table
of requests applied to the registry gives the next registry version and a
per-request outcome.  Reruns with the same requests change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.functions.names import blank_to_null, match_key, name_key
from cxtriage.functions.timecols import iso_local_text, local_text_to_timestamp


def created_ts(col: Column | None = None) -> Column:
    """Registry ``created_at`` (ISO text, local time) as a timestamp."""
    return local_text_to_timestamp(F.col("created_at") if col is None else col)


def study_counts(preds: DataFrame) -> DataFrame:
    """Stored studies per exact patient_id (a partial aggregate: hot ids combine map-side)."""
    return preds.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_predictions")
    )


def patient_study_counts(patients: DataFrame, preds: DataFrame) -> DataFrame:
    """Every distinct registered patient_id with its number of studies (0 included)."""
    ids = patients.select("patient_id").distinct()
    return ids.join(study_counts(preds), "patient_id", "left").select(
        "patient_id", F.coalesce(F.col("total_predictions"), F.lit(0)).cast("long").alias("total_predictions")
    )


def name_index(patients: DataFrame) -> DataFrame:
    """Per case-folded name (``match_key``): number of registry rows and the earliest (created_at, id) patient."""
    keyed = patients.select(
        match_key(F.col("patient_name")).alias("match_key"),
        created_ts().alias("_ts"),
        "patient_id",
    )
    return keyed.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct(F.col("_ts").isNull().alias("_n"), "_ts", "patient_id")).alias("_first"),
    ).select("match_key", "matches", F.col("_first.patient_id").alias("matched_id"))


def resolve_names(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Requests that give only a name, matched to registry patients by whole name ignoring case.

    Adds ``matches`` (registry rows with that name), ``matched_id`` (the
    earliest registered of them, null when none) and ``name_key`` (the name
    in lower case, which groups new patients).
    """
    named = requests.filter(
        blank_to_null(F.col("patient_id")).isNull() & blank_to_null(F.col("patient_name")).isNotNull()
    ).withColumns({"match_key": match_key(F.col("patient_name")), "name_key": name_key(F.col("patient_name"))})
    idx = name_index(patients)
    j = named.join(idx, "match_key", "left").drop("match_key")
    return j.withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))


def new_patient_id(key: Column) -> Column:
    """Registry id for an auto-created patient: 'P' and 20 hex digits of a hash of its name key.

    Stable across reruns (no clock, no randomness) and, at 80 bits, unique
    for any realistic registry.
    """
    return F.concat(F.lit("P"), F.upper(F.substring(F.sha2(key, 256), 1, 20)))


AUTO_NOTE = "auto-created at upload"


def auto_register(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """New registry rows for unmatched upload names: one per lower-cased name.

    Fields come from the name's earliest request (received_at, request_id).
    """
    unmatched = resolve_names(requests, patients).filter(F.col("matches") == 0)
    first = unmatched.groupBy("name_key").agg(
        F.min(F.struct("received_at", "request_id", "patient_name", "patient_age", "patient_sex")).alias("_r")
    )
    return first.select(
        "name_key",
        new_patient_id(F.col("name_key")).alias("patient_id"),
        F.col("_r.patient_name").alias("patient_name"),
        F.col("_r.patient_age").alias("patient_age"),
        F.col("_r.patient_sex").alias("patient_sex"),
        F.lit("").alias("phone"),
        F.lit("").alias("address"),
        F.lit(AUTO_NOTE).alias("notes"),
        iso_local_text(F.col("_r.received_at")).alias("created_at"),
    )


def demographics_reason(pid: Column, name: Column, age: Column, sex: Column, follow_up: Column | None = None) -> Column:
    """First failing demographic check, else null (empty strings count as absent)."""
    sex_ok = sex.isNull() | sex.isin("M", "F", "")
    reason = F.when(blank_to_null(pid).isNull() & blank_to_null(name).isNull(), F.lit("no_patient")).when(
        age.isNotNull() & ~age.between(0, 150), F.lit("bad_age")
    ).when(~sex_ok, F.lit("bad_sex"))
    if follow_up is not None:
        reason = reason.when(follow_up < 0, F.lit("bad_follow_up"))
    return reason


def registration_outcome(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Status of each create request: invalid, exists, duplicate or created.

    A valid request whose id is not registered is created when it is the
    earliest valid request for its id (received_at, then request_id);
    later ones are duplicates.  The earliest request per id is found with a
    partial aggregate and joined back, so a hot id never sits in one window.
    """
    creates = requests.filter(F.col("action") == "create")
    pid, name = blank_to_null(F.col("patient_id")), blank_to_null(F.col("patient_name"))
    invalid = (
        pid.isNull()
        | name.isNull()
        | (F.col("patient_age").isNotNull() & ~F.col("patient_age").between(0, 150))
        | ~(F.col("patient_sex").isNull() | F.col("patient_sex").isin("M", "F", ""))
    )
    c = creates.withColumn("_invalid", invalid)
    registered = patients.select(F.col("patient_id").alias("_reg")).distinct()
    c = c.join(registered, F.col("patient_id") == F.col("_reg"), "left").withColumn("_exists", F.col("_reg").isNotNull())
    firsts = (
        c.filter(~F.col("_invalid"))
        .groupBy("patient_id")
        .agg(F.min(F.struct("received_at", "request_id")).alias("_w"))
        .select(F.col("patient_id").alias("_fid"), F.col("_w.request_id").alias("_first_req"))
    )
    c = c.join(firsts, F.col("patient_id") == F.col("_fid"), "left")
    status = (
        F.when(F.col("_invalid"), F.lit("invalid"))
        .when(F.col("_exists"), F.lit("exists"))
        .when(F.col("request_id") != F.col("_first_req"), F.lit("duplicate"))
        .otherwise(F.lit("created"))
    )
    return c.withColumn("status", status).drop("_invalid", "_reg", "_exists", "_fid", "_first_req")


REGISTRY_COLUMNS = ["patient_id", "patient_name", "patient_age", "patient_sex", "phone", "address", "notes", "created_at"]


def registry_with_created(patients: DataFrame, outcome: DataFrame) -> DataFrame:
    """The next registry version: current rows plus the created patients."""
    created = outcome.filter(F.col("status") == "created").select(
        "patient_id", "patient_name", "patient_age", "patient_sex", "phone", "address", "notes",
        iso_local_text(F.col("received_at")).alias("created_at"),
    )
    return patients.select(*REGISTRY_COLUMNS).unionByName(created)


def deletion_counts(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Per delete request, how many registry rows carry its id (all applied together)."""
    deletes = requests.filter(F.col("action") == "delete").select("request_id", "patient_id")
    counts = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("deleted"))
    return deletes.join(counts, "patient_id", "left").select(
        "request_id", "patient_id", F.coalesce(F.col("deleted"), F.lit(0)).cast("long").alias("deleted")
    )


def registry_without_deleted(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """The next registry version with every deleted id removed; studies are not touched."""
    ids = requests.filter(F.col("action") == "delete").select("patient_id").distinct()
    return patients.join(ids, "patient_id", "left_anti")
