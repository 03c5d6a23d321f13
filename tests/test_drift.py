"""Weekly distances of probabilities from the baseline, against a comparison at every value."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from cxtriage.operators import drift
from cxtriage.operators.drift import score_drift

START = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)


def test_distances_equal_a_comparison_at_every_value(spark):
    pick = random.Random(6)
    names = {("v1", 0): "Mass", ("v1", 1): "", ("v1", 2): "Edema", ("v2", 0): "Mass"}
    # Coarse values repeat; tiny ones, bounds and non-finite ones test the ranges.
    odd = [0.0, 1.0, 1e-30, 3e-5, 0.0009765625, 0.65, 0.5, None, float("nan"), float("inf"), -0.25]
    scores = []
    for _ in range(1500):
        week, version = pick.randint(-1, 7), pick.choice(["v1", "v1", "v2"])
        if version == "v2" and week < 4:
            continue
        probs = [pick.choice([pick.choice(odd), pick.random() ** (1 + week / 8), round(pick.random(), 2)]) for _ in range(4)]
        at = START + dt.timedelta(days=7 * week, seconds=pick.choice([0, 604799, pick.randint(0, 604799)]))
        scores.append((version, at, pick.choice([None, *[probs] * 9]), pick.choice(["failed", *[None] * 9])))
    values = defaultdict(lambda: defaultdict(list))
    for version, at, probs, error in scores:
        week = (at - START).days // 7
        for slot, p in enumerate(probs or ()):
            if error is None and week >= 0 and names.get((version, slot)) and p is not None and p == p:
                values[version, names[version, slot]][max(week, 3)].append(p)

    expected = {}
    for (version, disease), weeks in values.items():
        base = weeks.pop(3, None)
        for week, own in weeks.items():
            def share(rows, x):
                return sum(p <= x for p in rows) / len(rows)

            gap = max(abs(share(own, x) - share(base, x)) for x in {*own, *base}) if base else None
            found = [rows and sum(p >= 0.65 for p in rows) / len(rows) for rows in (own, base)]
            expected[version, disease, START.date() + dt.timedelta(days=7 * week)] = (len(own), *found, gap)
    table = spark.createDataFrame(scores, "model_version string, scored_at timestamp, probs array<double>, error string").repartition(5)
    labels = spark.createDataFrame([(*k, v) for k, v in names.items()], "model_version string, slot int, label string")
    result = {tuple(r[:3]): tuple(r[3:]) for r in score_drift(table, labels, START.date()).collect()}
    assert result.keys() == expected.keys() and len(result) == 12
    for key, row in expected.items():
        assert result[key] == pytest.approx(row)
    assert score_drift(table.limit(0), labels, START.date()).count() == 0


def test_tasks_grow_with_the_scores(spark, monkeypatch, capsys):
    monkeypatch.setattr(drift, "ROWS_PER_TASK", 10)
    labels = spark.createDataFrame([("v1", 0, "Mass")], "model_version string, slot int, label string")
    for rows in (40, 400):
        scores = [("v1", START + dt.timedelta(hours=i), [i / rows], None) for i in range(rows)]
        table = spark.createDataFrame(scores, "model_version string, scored_at timestamp, probs array<double>, error string")
        score_drift(table, labels, START.date()).explain()
        plan = capsys.readouterr().out
        # Both the rows and the values taken from them.
        assert len(re.findall(rf", {rows // 10 + 1}\), REPARTITION_BY_NUM", plan)) == 2
