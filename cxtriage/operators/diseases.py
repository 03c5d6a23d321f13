"""Which diseases a study shows, and how often two of them are found together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.operators.joins import materialize
from cxtriage.schemas import ERROR_FINDING, NO_FINDING


def scored(decoded: Column) -> Column:
    """True when the label could be read and holds no failed scoring."""
    failed = F.exists(decoded, lambda f: f["disease"].eqNullSafe(F.lit(ERROR_FINDING[0])))
    return decoded.isNotNull() & ~failed


def disease_names(decoded: Column) -> Column:
    """Distinct disease names of a study in code-point order, 'No Finding' left out."""
    names = F.transform(decoded, lambda f: f["disease"])
    return F.array_sort(F.array_distinct(F.filter(names, lambda d: d.isNotNull() & (d != F.lit(NO_FINDING[0])))))


def cooccurrence(studies: DataFrame) -> DataFrame:
    """Pairs of diseases found in one study, with their lift over independent occurrence.

    ``studies`` needs ``diseases``, the sorted distinct names of each study.
    One pass counts all studies (both names null), single diseases (second
    name null) and pairs; the counts, at most diseases squared, are written once.
    """
    d = F.col("diseases")
    none = F.lit(None).cast("string")
    everything = F.array(F.struct(none.alias("a"), none.alias("b")))
    singles = F.transform(d, lambda a: F.struct(a.alias("a"), none.alias("b")))
    pairs = F.flatten(
        F.transform(d, lambda a: F.transform(F.filter(d, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    counts = materialize(
        studies.select(F.explode(F.concat(everything, singles, pairs)).alias("p"))
        .groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.filter("a IS NULL").agg(F.max("n")).scalar()
    single = counts.filter("a IS NOT NULL AND b IS NULL")
    out = (
        counts.filter("b IS NOT NULL").select(F.col("a").alias("disease_a"), F.col("b").alias("disease_b"), F.col("n").alias("studies"))
        .join(single.select(F.col("a").alias("disease_a"), F.col("n").alias("studies_a")), "disease_a")
        .join(single.select(F.col("a").alias("disease_b"), F.col("n").alias("studies_b")), "disease_b")
    )
    lift = F.col("studies").cast("double") * total / (F.col("studies_a").cast("double") * F.col("studies_b"))
    return out.select("disease_a", "disease_b", "studies", "studies_a", "studies_b", lift.alias("lift"))
