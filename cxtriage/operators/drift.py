"""How far a model's probabilities have moved from those of its first weeks.

The distance between a week and the baseline is the Kolmogorov-Smirnov
statistic, the largest gap between their cumulative shares.  Between two
values of the week its own share stands still while the baseline's can only
rise, so the largest gap lies at a value of the week or just below one; the
baseline is never paired with every week.

Values are dealt to tasks by narrow ranges, counted, and reduced to the
lowest and highest gap of every range and week; the few sums of the ranges
below are added afterwards.  The number of tasks follows the number of rows,
so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cxtriage.operators.joins import materialize
from cxtriage.schemas import DEFAULT_THRESHOLD

WEEK_SECONDS = 7 * 86400
RANGES = 1024
# A row holds one probability for every disease.
ROWS_PER_TASK = 25_000


def _value_range(value: Column) -> Column:
    """A number that rises with the value: 1024 equal ranges of 0 to 1, the lowest one split again by powers of two."""
    even = F.floor(value * RANGES)
    return F.when(value >= 1 / RANGES, even).when(value > 0, F.floor(F.log2(value))).otherwise(even - 2000)


def weekly_probabilities(scores: DataFrame, model_labels: DataFrame, first_day: dt.date) -> DataFrame:
    """Usable probabilities as (model_version, disease, week, value); weeks count from ``first_day``, 00:00 UTC."""
    start = dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.UTC)
    usable = scores.filter((F.col("scored_at") >= F.lit(start)) & F.col("probs").isNotNull() & F.col("error").isNull())
    week = F.floor((F.unix_seconds("scored_at") - int(start.timestamp())) / WEEK_SECONDS).cast("int")
    slots = usable.select("model_version", week.alias("week"), F.posexplode("probs").alias("slot", "value"))
    named = model_labels.filter("label != ''").select("model_version", "slot", F.col("label").alias("disease"))
    values = slots.filter("value is not null and not isnan(value)").join(named, ["model_version", "slot"])
    return values.select("model_version", "disease", "week", F.col("value").cast("double").alias("value"))


def score_drift(scores: DataFrame, model_labels: DataFrame, first_day: dt.date, baseline_weeks: int = 4,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per model version, disease and week after the baseline: share of findings, and distance from the baseline.

    Both baseline columns are null where the baseline has no probability.
    """
    series = ["model_version", "disease"]
    tasks = scores.count() // ROWS_PER_TASK + 1
    # Dealt out as rows: one file of scores holds many times as many probabilities.
    spread = scores.select("model_version", "scored_at", "probs", "error").repartition(tasks, "scored_at", "probs")
    week = F.when(F.col("week") < baseline_weeks, -1).otherwise(F.col("week"))
    values = weekly_probabilities(spread, model_labels, first_day).withColumn("week", week)
    in_baseline = F.col("week") < 0

    # One row for each disease and week.
    found = F.count_if(F.col("value") >= threshold)
    totals = values.groupBy(*series, "week").agg(F.count("*").alias("scores"), found.alias("found"))
    baseline = totals.filter(in_baseline).select(*series, F.col("scores").alias("base_scores"), F.col("found").alias("base_found"))
    totals = materialize(totals.join(baseline, series, "left"))

    counts = (
        values.withColumn("range", _value_range(F.col("value")))
        .repartition(tasks, *series, "range")
        .groupBy(*series, "range", "week", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("base_n", F.when(in_baseline, F.col("n")).otherwise(0))
    )
    in_range = Window.partitionBy(*series, "range")
    ranked = counts.withColumns({
        "base_upto": F.sum("base_n").over(in_range.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "base_at": F.sum("base_n").over(Window.partitionBy(*series, "range", "value")),
    }).withColumn("upto", F.sum("n").over(Window.partitionBy(*series, "range", "week").orderBy("value")))

    # Gaps times both numbers of scores, so that they are whole numbers.
    def gap(own: Column, base: Column) -> Column:
        return own * F.col("base_scores") - base * F.col("scores")

    gap_at = gap(F.col("upto"), F.col("base_upto"))
    gap_before = gap(F.col("upto") - F.col("n"), F.col("base_upto") - F.col("base_at"))
    ranges = ranked.join(F.broadcast(totals), [*series, "week"]).groupBy(*series, "range", "week", "scores", "found", "base_scores", "base_found").agg(
        F.sum("n").alias("n"), F.sum("base_n").alias("base_n"),
        F.min(F.least(gap_at, gap_before)).alias("lowest"), F.max(F.greatest(gap_at, gap_before)).alias("highest"),
    )

    def below(n: str, rows: Window) -> Column:
        return F.coalesce(F.sum(n).over(rows.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))

    gap_below = gap(below("n", Window.partitionBy(*series, "week")), below("base_n", Window.partitionBy(*series)))
    largest = F.greatest(F.abs(F.col("gap_below") + F.col("lowest")), F.abs(F.col("gap_below") + F.col("highest")))
    return (
        ranges.withColumn("gap_below", gap_below)
        .filter(~in_baseline)
        .groupBy(*series, "week", "scores", "found", "base_scores", "base_found")
        .agg(F.max(largest).alias("gap"))
        .select(
            *series, F.date_add(F.lit(first_day), F.col("week") * 7).alias("week_start"), "scores",
            (F.col("found") / F.col("scores")).alias("found_share"), (F.col("base_found") / F.col("base_scores")).alias("baseline_share"),
            (F.col("gap") / F.col("scores") / F.col("base_scores")).alias("distance"),
        )
    )
