"""Studies without personal data, for research.

Ids are replaced by keyed hashes (HMAC-SHA-256), so that nobody without the
secret can try out known ids.  The secret reaches the job as data, not as a
literal of the plan, which Spark writes to its event log.  Dates become days
since the patient's first study, and of the findings only the disease, its
probability and its severity level remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.functions import labels as L
from cxtriage.functions.timecols import ingest_time
from cxtriage.operators.joins import spread_null_key

BLOCK_BYTES = 64  # of SHA-256
MIN_SECRET_BYTES = 16


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA-256 of a text as lowercase hex; ``inner`` and ``outer`` are the secret's two padded forms."""
    first = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(first)), 256)


def padded_secret(secret: bytes) -> tuple[bytes, bytes]:
    """The inner and outer form of a secret that HMAC hashes with; secrets longer than a block are refused."""
    if not MIN_SECRET_BYTES <= len(secret) <= BLOCK_BYTES:
        raise ValueError(f"the secret must have {MIN_SECRET_BYTES} to {BLOCK_BYTES} bytes")
    block = secret.ljust(BLOCK_BYTES, b"\0")
    return bytes(b ^ 0x36 for b in block), bytes(b ^ 0x5C for b in block)


def research_findings(decoded: Column) -> Column:
    """Findings in stored order with disease, probability (non-finite: null) and severity level only."""
    return F.transform(
        decoded,
        lambda f: F.struct(f["disease"].alias("disease"), L.finite_or_null(f["probability"]).alias("probability"), f["severity_level"].alias("severity_level")),
    )


def deidentified(studies: DataFrame, secret: bytes) -> DataFrame:
    """One row per study: study_key, patient_key, day, patient_age, patient_sex and findings.

    The same secret gives the same keys.  Studies without a patient id, or with an
    empty one, have neither patient_key nor day.
    """
    pads = studies.sparkSession.createDataFrame([padded_secret(secret)], "inner_pad binary, outer_pad binary")
    inner, outer = pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()
    v = studies.select(
        "object_id", F.nullif("patient_id", F.lit("")).alias("patient_id"), F.unix_seconds(ingest_time(F.col("object_id"))).alias("at"),
        "patient_age", "patient_sex", "predicted_label",
    )
    # An aggregate and a join instead of a window: a patient with very many studies stays spread over tasks.
    first = v.filter("patient_id is not null").groupBy(F.col("patient_id").alias("patient")).agg(F.min("at").alias("first_at"))
    dated = v.join(first, spread_null_key(F.col("patient_id"), F.col("object_id")) == F.col("patient"), "left")
    return dated.select(
        keyed_hash(F.concat(F.lit("study:"), "object_id"), inner, outer).alias("study_key"),
        keyed_hash(F.concat(F.lit("patient:"), "patient_id"), inner, outer).alias("patient_key"),
        F.floor((F.col("at") - F.col("first_at")) / 86400).cast("int").alias("day"),
        "patient_age", "patient_sex",
        research_findings(L.decode_findings(F.col("predicted_label"))).alias("findings"),
    )
