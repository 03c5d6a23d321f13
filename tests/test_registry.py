"""Registry mutations as set transforms: create, delete, name resolution."""

from __future__ import annotations

from pyspark.sql import functions as F

from cxtriage.operators import registry

REQ_SCHEMA = (
    "request_id long, received_at timestamp, action string, patient_id string, patient_name string, "
    "patient_age int, patient_sex string, phone string, address string, notes string"
)


def _patients(spark):
    # Made-up registry rows for the test.
    return spark.createDataFrame(
        [
            ("P1", "An", 30, "M", "", None, None, "2024-01-01T00:00:00"),
            ("P1", "An", 30, "M", "", None, None, "2024-02-01T00:00:00"),
            ("P2", "Bình", 40, "F", "", None, None, "2024-01-01T00:00:00"),
        ],
        "patient_id string, patient_name string, patient_age int, patient_sex string, phone string, address string, notes string, created_at string",
    )


def _requests(spark):
    # Made-up create and delete requests for the test.
    rows = [
        (1, "2025-01-01 00:00:00", "create", "P1", "An", 30, "M"),       # exists
        (2, "2025-01-01 00:00:05", "create", "N1", "Cúc", 20, "F"),      # duplicate of 3 (3 is earlier)
        (3, "2025-01-01 00:00:01", "create", "N1", "Cúc", 20, "F"),      # created
        (4, "2025-01-01 00:00:02", "create", "N2", "Dũng", 151, "M"),    # invalid age
        (5, "2025-01-01 00:00:03", "create", "", "Em", 20, "M"),         # invalid: no id
        (6, "2025-01-01 00:00:04", "create", "N3", "Gia", 20, "m"),      # invalid sex
        (7, "2025-01-01 00:00:00", "delete", "P1", None, None, None),
        (8, "2025-01-01 00:00:01", "delete", "P1", None, None, None),
        (9, "2025-01-01 00:00:02", "delete", "ZZ", None, None, None),
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], "0", None, None) for r in rows],
        REQ_SCHEMA.replace("received_at timestamp", "received_at string"),
    )
    return df.withColumn("received_at", F.to_timestamp("received_at"))


def test_registration_outcome(spark):
    out = {r["request_id"]: r["status"] for r in registry.registration_outcome(_requests(spark), _patients(spark)).collect()}
    assert out == {1: "exists", 2: "duplicate", 3: "created", 4: "invalid", 5: "invalid", 6: "invalid"}


def test_rerun_changes_nothing(spark):
    reqs, pats = _requests(spark), _patients(spark)
    v1 = registry.registry_with_created(pats, registry.registration_outcome(reqs, pats))
    v2 = registry.registry_with_created(v1, registry.registration_outcome(reqs, v1))
    assert v1.count() == 4 and sorted(map(tuple, v2.collect())) == sorted(map(tuple, v1.collect()))
    created = v1.filter("patient_id = 'N1'").first()
    assert created["created_at"] == "2025-01-01T07:00:01.000000"


def test_deletes_count_all_rows_and_apply_together(spark):
    out = {r["request_id"]: r["deleted"] for r in registry.deletion_counts(_requests(spark), _patients(spark)).collect()}
    assert out == {7: 2, 8: 2, 9: 0}
    left = registry.registry_without_deleted(_patients(spark), _requests(spark))
    assert [r["patient_id"] for r in left.collect()] == ["P2"]


def test_name_resolution_is_literal_and_case_folded(spark):
    # Made-up names for the test.
    pats = spark.createDataFrame(
        [("P1", "NGUYỄN Văn A", "2024-01-02T00:00:00"), ("P2", "nguyễn văn a", "2024-01-01T00:00:00"), ("P3", "A.B", "2024-01-01T00:00:00")],
        "patient_id string, patient_name string, created_at string",
    )
    reqs = spark.createDataFrame(
        [(1, None, "Nguyễn Văn A"), (2, "", "nguyen van a"), (3, None, "A*B"), (4, None, "a.b"), (5, "X", "a.b")],
        "request_id long, patient_id string, patient_name string",
    )
    out = {r["request_id"]: (r["matched_id"], r["matches"]) for r in registry.resolve_names(reqs, pats).collect()}
    assert out == {1: ("P2", 2), 2: (None, 0), 3: (None, 0), 4: ("P3", 1)}
