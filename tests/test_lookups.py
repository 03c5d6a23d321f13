"""Lookups and counts used directly by the screens."""

from __future__ import annotations

from pyspark.sql import functions as F

from cxtriage.functions import labels as L
from cxtriage.functions.timecols import as_of_literal
from cxtriage.operators import lookups


def _studies(spark):
    # Made-up stored studies for the test.
    rows = [
        ("6774d63a00000003d1000001", "P1", '[{"disease": "Mass", "severity_level": 4}, {"disease": "Nodule", "severity_level": 2}]'),
        ("6774d63a00000003d1000002", "P2", '[{"disease": "Nodule", "severity_level": 2}, {"disease": "Mass", "severity_level": 4}]'),
        ("6774d63a00000003d1000003", "P2", "[]"),
        ("legacy-1", None, "not json"),
    ]
    df = spark.createDataFrame(rows, "object_id string, patient_id string, predicted_label string")
    from cxtriage.operators.studies import with_ingest_time

    return with_ingest_time(df).withColumn("_findings", L.decode_findings(F.col("predicted_label")))


def test_severity_filter_reads_the_first_finding(spark):
    s = _studies(spark)
    assert [r["object_id"] for r in lookups.filter_severity(s, 2).collect()] == ["6774d63a00000003d1000002"]


def test_counts(spark):
    s = _studies(spark)
    assert lookups.count_studies(s).first()["total"] == 4
    assert {r["disease"]: r["n"] for r in lookups.disease_distribution(s).collect()} == {"Mass": 1, "Nodule": 1}
    assert lookups.high_risk_count(s).first()["high_risk"] == 1
    assert lookups.distinct_disease_count(s).first()["diseases"] == 2
    as_of = as_of_literal("2025-01-02 05:44:26")  # exactly 24 hours after the ids' insert time
    assert lookups.recent_count(s, as_of).first()["recent"] == 3


def test_registry_lookups(spark):
    # Made-up registry rows for the test.
    pats = spark.createDataFrame(
        [("P1", "Trần Thị Mai", "2024-01-02T00:00:00"), ("P1", "Trần Thị Mai", "2024-01-01T00:00:00"), ("P2", "Lê (Văn) An", "2024-01-01T00:00:00")],
        "patient_id string, patient_name string, created_at string",
    )
    assert lookups.patient_by_id(pats, "P1").first()["created_at"] == "2024-01-01T00:00:00"
    assert lookups.count_patients(pats, "TRẦN").first()["total"] == 2
    assert lookups.count_patients(pats, "").first()["total"] == 3
    s = _studies(spark)
    # The search text is literal: parentheses are not a regex group.
    assert [r["patient_id"] for r in lookups.studies_by_registry_name(s, pats, "(văn)").collect()] == ["P2", "P2"]
    assert lookups.studies_by_registry_name(s, pats, "l.*an", regex=True).count() == 2
