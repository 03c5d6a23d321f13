"""The research export: keys, days and findings, and nothing that names a patient."""

from __future__ import annotations

import contextlib
import hmac
import io

import pytest

from cxtriage.operators.research import deidentified

SECRET = b"made up for this test"
DAY = 86400


def _key(kind, value):
    return hmac.digest(SECRET, f"{kind}:{value}".encode(), "sha256").hex()


def test_export_keeps_time_between_studies_but_no_identity(spark):
    start = 0x67000000
    label = '[{"disease":"Mass","probability":NaN,"severity_level":3,"severity_name":"x","description":"Ann"},{"disease":"Edema","probability":0.7}]'
    ids = [f"{start + s:08X}{i:016x}" for i, s in enumerate([5 * DAY, 0, DAY - 1, DAY, 7, 9, 11])]
    rows = [
        (ids[0], "Ann", 40, "F", label), (ids[1], "Ann", 40, None, "[]"), (ids[2], "Ann", None, "F", '{"disease":"Mass"}'), (ids[3], "Ann", 41, "F", "[{"),
        (ids[4], "ann", 5, "M", None), (ids[5], "", 5, "M", ""), (ids[6], None, 5, "M", "[]"), ("legacy", "Ann", 5, "M", "[]"), ("old", "Éva", 5, "M", "[]"),
    ]
    table = spark.createDataFrame(rows, "object_id string, patient_id string, patient_age int, patient_sex string, predicted_label string")
    out = deidentified(table, SECRET)
    found = {r.study_key: r for r in out.collect()}
    assert out.columns == ["study_key", "patient_key", "day", "patient_age", "patient_sex", "findings"]
    days = [5, 0, 0, 1, 0, None, None, None, None]
    for (object_id, patient, age, sex, _), day in zip(rows, days, strict=True):
        row = found.pop(_key("study", object_id))
        assert tuple(row)[1:5] == (_key("patient", patient) if patient else None, day, age, sex)
    assert not found
    lists = {r.study_key: r.findings and [tuple(f) for f in r.findings] for r in out.collect()}
    assert [lists[_key("study", r[0])] for r in rows[:6]] == [[("Mass", None, 3), ("Edema", 0.7, None)], [], [("Mass", None, None)], None, None, None]
    assert deidentified(table.limit(0), SECRET).count() == 0
    with pytest.raises(ValueError):
        deidentified(table, b"short")


def test_the_plan_does_not_show_the_secret(spark, small_dir):
    preds = spark.read.parquet(f"{small_dir}/predictions.parquet")
    out = deidentified(preds, SECRET)
    out.collect()
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        out.explain("extended")
    pads = [bytes(b ^ pad for b in SECRET).hex().upper() for pad in (0x36, 0x5C)]
    assert "study:" in shown.getvalue() and not any(p[:16] in shown.getvalue().upper() for p in pads)
