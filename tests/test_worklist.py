"""Worklist order, paging and the plan it runs with."""

from __future__ import annotations

from pyspark.sql import functions as F

from cxtriage.operators.paging import numbered, page
from cxtriage.operators.worklist import priority_queue

AS_OF = "2025-04-01 00:00:00"


def _studies(spark):
    # Made-up studies for the test.
    rows = [
        ("a", "2025-03-31 23:00:00", 4, False),   # fresh level 4
        ("b", "2025-03-28 15:00:00", 0, False),   # level 0 waiting 81 h
        ("c", "2025-03-01 00:00:00", 4, True),    # examined: always last
        ("d", None, 2, False),                     # no timestamp: waits 0 h
        ("e", "2025-03-31 23:00:00", 4, False),   # tie with a
    ]
    df = spark.createDataFrame(rows, "object_id string, ts string, severity_level int, examined boolean")
    return df.withColumn("ingested_at", F.to_timestamp("ts")).drop("ts")


def test_order_and_scores(spark):
    got = priority_queue(_studies(spark), AS_OF).collect()
    assert [r["object_id"] for r in got] == ["b", "a", "e", "d", "c"]
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5]
    assert got[0]["priority_score"] == 40.5 and got[1]["priority_score"] == 40.5
    assert got[3]["hours_waiting"] == 0.0


def test_ascending_keeps_unexamined_first(spark):
    got = priority_queue(_studies(spark), AS_OF, direction="asc").collect()
    assert got[-1]["object_id"] == "c"


def test_date_bounds_are_local_days(spark):
    got = priority_queue(_studies(spark), AS_OF, start="2025-04-01", end="2025-04-01").collect()
    # 2025-03-31 23:00 UTC is 2025-04-01 06:00 local.
    assert sorted(r["object_id"] for r in got) == ["a", "e"]


def test_pages_concatenate_to_the_full_order(spark):
    df = spark.range(0, 57).withColumn("k", (F.col("id") * 7919) % 57)
    order = [F.col("k").desc(), F.col("id").asc()]
    full = [r["id"] for r in numbered(df, order).orderBy("position").collect()]
    pages = []
    for skip in range(0, 57, 10):
        pages += [r["id"] for r in page(df, order, 10, skip).orderBy("position").collect()]
    assert pages == full
    assert full == [r["id"] for r in df.orderBy(*order).collect()]


def test_numbered_positions_are_dense_across_partitions(spark):
    df = spark.range(0, 1000).repartition(7)
    pos = numbered(df, [F.col("id").desc()]).select("id", "position").collect()
    assert sorted((r["position"], r["id"]) for r in pos) == [(i + 1, 999 - i) for i in range(1000)]


def test_worklist_plan_is_top_k_without_python(spark, mid_dir):
    from cxtriage.plans.reading_room import priority_worklist

    plan = priority_worklist(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_bounds_reach_the_scan(spark, mid_dir):
    from cxtriage.plans.reading_room import priority_worklist

    bounded = priority_worklist(spark, mid_dir, start="2025-02-01", end="2025-02-07")
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(object_id" in plan.replace(" ", "")
    got = bounded.collect()
    from cxtriage.operators.studies import study_view
    from cxtriage.sources.tables import read_predictions

    lo, hi = "2025-01-31 17:00:00", "2025-02-07 17:00:00"
    inside = study_view(read_predictions(spark, mid_dir, ["object_id", "predicted_label"])).filter(
        (F.col("ingested_at") >= F.lit(lo).cast("timestamp")) & (F.col("ingested_at") < F.lit(hi).cast("timestamp"))
    )
    ids = {r[0] for r in inside.select("object_id").collect()}
    assert {r["object_id"] for r in got} <= ids and len(got) == min(100, len(ids))


def test_numbered_positions_survive_adaptive_coalescing(spark):
    # Wide rows and a tiny advisory size make adaptive execution merge the
    # sorted partitions differently for wide and narrow projections.
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096")
    try:
        df = spark.range(0, 20000).withColumn("k", (F.col("id") * 7919) % 20000).withColumn(
            "payload", F.repeat(F.lit("x"), 200)
        )
        got = numbered(df, [F.col("k").asc(), F.col("id").asc()]).select("k", "position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert sorted(r["position"] for r in got) == list(range(1, 20001))
    assert all(r["position"] == r["k"] + 1 for r in got)
