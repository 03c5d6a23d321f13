"""Readers for files as a user of the service has them on disk.

These are the production entry points for raw inputs: image folders through
Spark's ``binaryFile`` source, a headed manifest CSV, caption JSON lines and
the severity catalogue CSV.  Jobs that start from the exported tables use
``cxtriage.sources.tables`` instead; both give the same column layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_GLOB = "*.{png,PNG,jpg,JPG,jpeg,JPEG}"


def read_images(spark: SparkSession, root: str, glob: str = IMAGE_GLOB) -> DataFrame:
    """Image files under ``root`` (recursively): path, modification_time, length, content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def list_images(spark: SparkSession, root: str, glob: str = IMAGE_GLOB) -> DataFrame:
    """Directory listing of image files; the bytes are pruned and never read."""
    return read_images(spark, root, glob).select("path", "modification_time", "length")


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed manifest CSV read with every column as text, keyed by ``Image Index``."""
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    renames = {
        "Image Index": "image_index",
        "Follow-up #": "follow_up",
        "Patient ID": "patient_id",
        "Patient Name": "patient_name",
        "Patient Age": "patient_age",
        "Patient Sex": "patient_sex",
        "View Position": "view_position",
    }
    for old, new in renames.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def read_severity_csv(spark: SparkSession, path: str) -> DataFrame:
    """The severity catalogue CSV (Disease, Severity_Level, Severity_Name, Description).

    Rows are numbered in file order so that the last row for a repeated
    disease can win, as it does when the catalogue is loaded into a dict.
    """
    df = (
        spark.read.option("header", "true")
        .schema("Disease string, Severity_Level int, Severity_Name string, Description string")
        .csv(path)
    )
    return df.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col("Disease").alias("disease"),
        F.col("Severity_Level").alias("severity_level"),
        F.col("Severity_Name").alias("severity_name"),
        F.col("Description").alias("description"),
    )


def read_caption_json(spark: SparkSession, path: str) -> DataFrame:
    """Caption metadata as JSON lines with inferred types."""
    return spark.read.json(path)
