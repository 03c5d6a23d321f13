"""An index for searching studies by any part of a patient's name.

Two tables lie in the index folder.  ``pieces`` lists the distinct names under
every run of three characters they hold, in the order of the runs.  ``studies``
holds each study under its own name and under those of its patient in the
registry, in folders by a hash of the name.  A search reads the names under the
rarest run of its text, and then only the folders of those that contain it.

The index is a copy as of its writing; write a new one to a new path after
loading studies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.functions.names import fold_case, fold_text
from cxtriage.operators.joins import spread_null_key
from cxtriage.operators.storage import write_new_version

PIECE = 3
FOLDERS = 256


def _folder(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(FOLDERS)).cast("int")


def write_name_index(studies: DataFrame, patients: DataFrame, path: str) -> None:
    """Index ``studies`` (object_id, patient_id, patient_name and others) in the fresh folder ``path``.

    A study without a name is found by the empty search only.
    """
    registered = patients.filter("patient_id is not null and patient_name is not null").select(
        F.col("patient_id").alias("_id"), fold_case(F.col("patient_name")).alias("_registered")
    ).distinct()
    # Registry names are few for each id, so they travel as a list and a study is copied once a name.
    registered = registered.groupBy("_id").agg(F.collect_list("_registered").alias("_registered"))
    own = F.array(F.coalesce(fold_case(F.col("patient_name")), F.lit("")))
    every_name = F.array_distinct(F.concat(own, F.coalesce("_registered", F.array().cast("array<string>"))))
    named = studies.join(registered, spread_null_key(F.col("patient_id"), F.col("object_id")) == F.col("_id"), "left").select(
        *studies.columns, F.explode(every_name).alias("name")
    ).withColumn("folder", _folder(F.col("name")))
    # By ranges, so that the studies of one very frequent name are written by several tasks.
    named.repartitionByRange("folder", "name", "object_id").write.partitionBy("folder").mode("errorifexists").parquet(f"{path}/studies")
    names = studies.sparkSession.read.parquet(f"{path}/studies").select("name").distinct().filter(F.length("name") >= PIECE)
    runs = F.transform(F.sequence(F.lit(1), F.length("name") - (PIECE - 1)), lambda i: F.substring("name", i, PIECE))
    write_new_version(names.select(F.explode(F.array_distinct(runs)).alias("piece"), "name").orderBy("piece", "name"), f"{path}/pieces")


def search_name_index(spark: SparkSession, path: str, text: str) -> DataFrame:
    """The studies with a name that contains ``text``, literally and ignoring case; each once.

    Texts of one or two characters have no run to look up, so all names are compared.
    """
    needle = fold_text(text)
    studies = spark.read.parquet(f"{path}/studies")
    contains = F.instr("name", F.lit(needle)) > 0
    if len(needle) < PIECE:
        found = studies.filter(contains) if needle else studies
    else:
        pieces = spark.read.parquet(f"{path}/pieces")
        runs = {needle[i : i + PIECE] for i in range(len(needle) - PIECE + 1)}
        known = {r["piece"]: r["count"] for r in pieces.filter(F.col("piece").isin(*runs)).groupBy("piece").count().collect()}
        rarest = min(sorted(runs), key=lambda run: known.get(run, 0))
        names = pieces.filter((F.col("piece") == rarest) & contains).select("name", _folder(F.col("name")).alias("folder"))
        found = studies.join(names, ["folder", "name"])
    return found.drop("folder", "name").distinct()
