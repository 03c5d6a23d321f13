"""Batch readers for the service's Parquet tables.

Every table lives at ``<data_dir>/<name>.parquet``.  Readers select the
columns a job needs by name so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_appended(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """A table with the files appended to it so far: all of ``<name>*.parquet``, as its stream reads them."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet").select(*columns)


def read_predictions(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The prediction store as exported: one row per stored study."""
    return read_table(spark, data_dir, "predictions", columns)


def read_fact_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A large table whose rows get per-row work (parsing, decoding)."""
    return read_table(spark, data_dir, name, columns)


def read_patients(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The patient registry."""
    return read_table(spark, data_dir, "patients", columns)


def read_examined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark-examined requests, one row per request."""
    return read_table(spark, data_dir, "examined_changes", ["change_id", "object_id", "examined", "changed_at"])


def read_severity_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity catalogue as stored, in file order (``row_no``)."""
    return read_table(
        spark, data_dir, "severity_catalog", ["row_no", "disease", "severity_level", "severity_name", "description"]
    )


def read_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output slots of the scoring model: one row per (model_version, slot)."""
    return read_table(spark, data_dir, "model_labels", ["model_version", "slot", "label"]).dropDuplicates(
        ["model_version", "slot"]
    )


def read_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files without their bytes: path, size and modification time."""
    return read_table(spark, data_dir, "xray_files", ["path", "length", "modification_time"])


def read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files with their bytes, as a binary file listing gives them."""
    return read_table(spark, data_dir, "xray_files", ["path", "modification_time", "length", "content"])


def distinct_requests(df: DataFrame) -> DataFrame:
    """Requests logged more than once are identical copies; keep one of each.

    Copies are whole-row equal, so ``distinct`` (a hash aggregate on all
    columns, combined map-side) removes them.
    """
    return df.distinct()


def utf8_text(col) -> F.Column:
    """Binary message value decoded as UTF-8 text."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
