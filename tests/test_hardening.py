"""Inputs that once broke or lost data: damaged headers, missing slots, loose JSON, folder tables, shared batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cxtriage.functions.labels import decode_findings
from cxtriage.functions.timecols import object_id_range


def test_date_ranges_keep_ids_that_mix_cases(spark):
    # 67Ea0000 and its neighbours, spelled in every case.
    spelled = [f"{a}{b}0000{'0' * 16}" for a in ("67e", "67E") for b in ("a", "A", "9", "b", "B")]
    ids = spark.createDataFrame([(i,) for i in [*spelled, "66" + "f" * 22, "68" + "0" * 22]], "i string")
    lo, hi = (str(dt.datetime.fromtimestamp(x, dt.UTC).replace(tzinfo=None)) for x in (0x67EA0000, 0x67EB0000))
    kept = {r.i for r in ids.filter(object_id_range(F.col("i"), lo, hi)).collect()}
    assert {i for i in spelled if i[3] in "aA"} <= kept
    assert all(i[:2] == "67" for i in kept)  # the exact test on the decoded time follows
