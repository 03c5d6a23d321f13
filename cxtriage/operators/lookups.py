"""Small lookups and counts the service's screens use directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.functions import labels as L
from cxtriage.functions.names import contains_text, matches_regex


def patient_by_id(patients: DataFrame, patient_id: str) -> DataFrame:
    """Point lookup of one registry row (the earliest registered when an id repeats)."""
    hit = patients.filter(F.col("patient_id") == F.lit(patient_id))
    return hit.orderBy(F.col("created_at").asc_nulls_last()).limit(1)


def filter_severity(studies: DataFrame, level: int) -> DataFrame:
    """Studies whose first finding has exactly this level; '[]', undecodable and level-less labels never match.

    ``studies`` needs the decoded ``_findings`` column.
    """
    return studies.filter(L.first_finding(F.col("_findings"))["severity_level"] == F.lit(level))


def name_filter(col: Column, text: str, regex: bool = False) -> Column:
    """Case-insensitive name match: literal containment, or a Unicode-aware regex on request."""
    return matches_regex(col, text) if regex else contains_text(col, text)


def studies_by_registry_name(preds: DataFrame, patients: DataFrame, text: str, regex: bool = False) -> DataFrame:
    """Studies whose patient id belongs to a registry patient whose name matches ``text``."""
    ids = patients.filter(name_filter(F.col("patient_name"), text, regex)).select("patient_id").distinct()
    return preds.join(ids, "patient_id", "left_semi")


def count_studies(preds: DataFrame) -> DataFrame:
    """Number of stored studies."""
    return preds.agg(F.count(F.lit(1)).alias("total"))


def count_patients(patients: DataFrame, search: str | None = None) -> DataFrame:
    """Number of registry rows matching a name search (all rows when the search is empty)."""
    rows = patients if not search else patients.filter(contains_text(F.col("patient_name"), search))
    return rows.agg(F.count(F.lit(1)).alias("total"))


def disease_distribution(studies: DataFrame) -> DataFrame:
    """Studies per primary disease (dashboard reading: 'No Finding' and 'Error' included)."""
    prim = L.stored_primary(F.col("_findings"))
    return studies.filter(prim.isNotNull()).groupBy(prim["disease"].alias("disease")).agg(F.count(F.lit(1)).alias("n"))


def high_risk_count(studies: DataFrame, level: int = 3) -> DataFrame:
    """Studies whose primary level (dashboard reading) is at least ``level``."""
    prim = L.stored_primary(F.col("_findings"))
    return studies.agg(F.count_if(F.coalesce(prim["level"] >= level, F.lit(False))).alias("high_risk"))


def recent_count(studies: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Studies ingested in the ``hours`` before ``as_of`` (both ends included)."""
    since = as_of - F.make_dt_interval(F.lit(0), F.lit(hours))
    return studies.agg(F.count_if((F.col("ingested_at") >= since) & (F.col("ingested_at") <= as_of)).alias("recent"))


def distinct_disease_count(studies: DataFrame) -> DataFrame:
    """Number of distinct primary diseases."""
    return disease_distribution(studies).agg(F.count(F.lit(1)).alias("diseases"))


def encode_findings(findings: Column) -> Column:
    """Findings as JSON text, non-ASCII kept (the stored label format)."""
    return F.to_json(findings)
