"""What-if and history reports against straightforward recomputation on made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from cxtriage.plans import planning

START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_registry_equals_requests_applied_one_by_one(spark, scratch):
    pick = random.Random(2)
    patients = [(pick.choice(["A", "B", "C", None, ""]), f"n{i}", 5, "F", "", "", "", "2024-07-01T08:00:00") for i in range(8)]
    requests = []
    for i in range(150):
        sex, age = pick.choice(["M", "F", "", None, "X"]), pick.choice([0, 150, 151, None, 40])
        row = (pick.choice(["create", "create", "delete"]), pick.choice([*"ABCDEFGHIJ", "", None]), pick.choice(["x", "y", "", None]), age, sex)
        requests.append((i, START + dt.timedelta(hours=pick.randint(0, 60)), *row, f"t{i}", None, None))
    person = "patient_id string, patient_name string, patient_age int, patient_sex string, phone string, address string, notes string"
    _write(
        spark, scratch, patients=(patients, f"{person}, created_at string"),
        registry_requests=(requests, f"request_id long, received_at timestamp, action string, {person}"),
    )
    rows = [(*p[:7], None) for p in patients]
    for i, _, action, pid, name, age, sex, *rest in sorted(requests, key=lambda r: (r[1], r[0])):
        if action == "delete":
            rows = [r for r in rows if pid is None or r[0] != pid]
        elif pid and name and (age is None or 0 <= age <= 150) and sex in ("M", "F", "", None) and all(r[0] != pid for r in rows):
            rows.append((pid, name, age, sex, *rest, i))
    after = planning.registry_after_requests(spark, scratch).collect()
    assert Counter((*r[:7], r.created_by) for r in after) == Counter(rows)
    received = {r[0]: r[1].replace(tzinfo=None) for r in requests}
    assert all(r.created_at == received.get(r.created_by, dt.datetime(2024, 7, 1, 1)) for r in after)
    # Applying the same requests to the result changes nothing.
    planning.run_registry_after_requests(spark, scratch, f"{scratch}/again/patients.parquet")
    spark.read.parquet(f"{scratch}/registry_requests.parquet").write.parquet(f"{scratch}/again/registry_requests.parquet")
    assert Counter(r[:7] for r in planning.registry_after_requests(spark, f"{scratch}/again").collect()) == Counter(r[:7] for r in rows)


def test_thresholds_equal_a_count_for_each(spark, scratch):
    pick = random.Random(3)
    labels = [("v1", 0, "Mass"), ("v1", 1, ""), ("v1", 2, "Edema"), ("v1", 3, "Hernia"), ("v2", 0, "Edema"), ("v2", 1, "Mass")]
    catalog = [(1, "Mass", 1, "", ""), (2, "Edema", 2, "", ""), (3, "Mass", 4, "", "")]
    levels = {"Mass": 4, "Edema": 2, "Hernia": 0}
    values = [0.5, 0.65, 0.649, 0.9, 0.1, float("nan"), None, 0.77]
    scores = []
    for _ in range(300):
        version = pick.choice(["v1", "v2"])
        probs = pick.choice([None, *[[pick.choice(values) for _ in range(4 if version == "v1" else 2)]] * 5])
        scores.append((f"i{pick.randint(0, 60)}", START + dt.timedelta(hours=pick.randint(0, 3)), version, probs, pick.choice([None, None, None, "failed"])))
    _write(
        spark, scratch, score_vectors=(scores, "image_path string, scored_at timestamp, model_version string, probs array<double>, error string"),
        model_labels=(labels, "model_version string, slot int, label string"),
        severity_catalog=(catalog, "row_no int, disease string, severity_level int, severity_name string, description string"),
    )
    usable = defaultdict(list)
    for path, at, version, probs, error in scores:
        if probs is not None and error is None:
            usable[path].append((at, version, probs))
    names = {(v, s): label for v, s, label in labels}

    def level(rows, threshold):
        latest = max(r[0] for r in rows)
        found = [names[v, i] for at, v, probs in rows if at == latest for i, p in enumerate(probs) if p is not None and p >= threshold / 100]
        return max((levels[f] for f in found if f), default=0)

    expected = {}
    for t in range(50, 95, 5):
        at = [(level(rows, t), level(rows, 65)) for rows in usable.values()]
        expected |= {(t, n): (sum(a == n for a, _ in at), sum(a == n != b for a, b in at)) for n in range(5)}
    assert {tuple(r[:2]): tuple(r[2:]) for r in planning.threshold_impact(spark, scratch).collect()} == expected


def test_queue_equals_a_count_at_every_hour(spark, scratch):
    pick = random.Random(4)

    def moment():
        return START + dt.timedelta(minutes=30 * pick.randint(0, 60))

    studies, changes = [], []
    for i in range(80):
        arrived = moment()
        label = pick.choice(['[{"disease":"a","severity_level":3}]', '{"disease":"a","severity_level":1}', "[]", None, '[{"disease":"a","severity_level":-1}]'])
        examined_at = pick.choice([None, moment().replace(tzinfo=None).isoformat()])
        studies.append((f"{int(arrived.timestamp()):08x}{i:016x}", label, pick.choice([True, False, None]), examined_at))
    studies.append(("legacy", None, None, None))
    for i in range(120):
        changes.append((i, pick.choice(studies)[0], pick.choice([True, False]), moment()))
    _write(
        spark, scratch, predictions=(studies, "object_id string, predicted_label string, examined boolean, examined_at string"),
        examined_changes=(changes, "change_id long, object_id string, examined boolean, changed_at timestamp"),
    )

    def waits(study, hour):
        object_id, _, examined, examined_at = study
        own = [(at, i, state) for i, o, state, at in changes if o == object_id]
        if own:
            return not max([x for x in own if x[0] <= hour], default=(0, 0, False))[2]
        return not examined or examined_at is not None and dt.datetime.fromisoformat(examined_at).replace(tzinfo=dt.UTC) > hour

    level = {studies[0][1]: 0} | {'[{"disease":"a","severity_level":3}]': 3, '{"disease":"a","severity_level":1}': 1}
    level |= dict.fromkeys(["[]", None, '[{"disease":"a","severity_level":-1}]'], 0)
    hours = [START + dt.timedelta(hours=h) for h in range(3, 29)]
    expected = {}
    for hour in hours:
        there = [s for s in studies if s[0] != "legacy" and int(s[0][:8], 16) <= hour.timestamp() and waits(s, hour)]
        expected |= {(hour.replace(tzinfo=None), n): sum(level[s[1]] == n for s in there) for n in range(5)}
    found = planning.queue_history(spark, scratch, str(hours[0].replace(tzinfo=None)), str(hours[-1].replace(tzinfo=None))).collect()
    assert {(r.hour, r.severity_level): r.waiting for r in found} == expected


def test_reconciliation_names_every_case(spark, scratch):
    def record(path, patient, minute):
        return (START + dt.timedelta(minutes=minute), json.dumps({"hdfs_path": path, "Patient ID": patient}).encode())

    sent = [record("ok", 7, 3), record("ok", "7", 1), record("two", "a", 1), record("two", "b", 2), record("two", "", 2), record("gone", "a", 4), record("", "a", 5), (START, b"{cut")]
    _write(
        spark, scratch, arrival_messages=(sent, "broker_ts timestamp, value binary"),
        arrival_images=([("ok",), ("two",), ("never",)], "path string"),
    )
    found = {r.image_path: tuple(r)[1:5] for r in planning.intake_reconciliation(spark, scratch).collect()}
    assert found == {
        "ok": ("ok", True, 2, 1), "two": ("conflict", True, 3, 2), "gone": ("lost", False, 1, 1), "never": ("unpublished", True, 0, 0), None: ("no_path", False, 2, 1),
    }
    planning.run_intake_reconciliation(spark, scratch, f"{scratch}/again")
    assert [r.image_path for r in spark.read.parquet(f"{scratch}/again").collect()] == ["never"]
