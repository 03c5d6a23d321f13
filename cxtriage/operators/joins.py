"""Join helpers: spreading null keys and writing small shared results once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def spread_null_key(key: Column, *row_id: Column) -> Column:
    """Join key whose nulls are replaced by a value unique to the row.

    Rows with a null key never match in an outer join, yet a hash join sends
    all of them to one task.  Replacing the null by a per-row value that no
    real key can take (it starts with a NUL character) spreads them evenly
    and keeps them unmatched.
    """
    salt = F.concat(F.lit("\u0000"), F.concat_ws(":", *[c.cast("string") for c in row_id]))
    return F.coalesce(key, salt)


def materialize(df: DataFrame, max_files: int | None = 8) -> DataFrame:
    """Compute a small ``df`` once, write it to the shared work folder and read it back.

    Used for small intermediate results that several outputs derive from
    (for example the one-pass dashboard aggregate), so the large scan under
    them runs once and later plans start from the written table, with no
    lineage back to the scan.  The table goes under the session's shared
    ``spark.checkpoint.dir``; ``max_files`` caps the number of files written
    (the result is small by construction); ``None`` keeps the partitions
    as they are, for results of any size.
    """
    import uuid

    from cxtriage.session import shared_work_dir

    path = f"{shared_work_dir(df.sparkSession)}/cxtriage/tables/{uuid.uuid4().hex}"
    (df if max_files is None else df.coalesce(max_files)).write.parquet(path)
    return df.sparkSession.read.parquet(path)
