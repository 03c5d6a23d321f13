"""Decoding the stored ``predicted_label`` text and reading its first finding.

The prediction store keeps the ranked findings of a study as JSON text.
Besides a normal array it holds odd values: a bare object, ``[]``, null or
empty text, truncated JSON, ``NaN`` probabilities and findings without a
severity level.  These helpers give every consumer one consistent reading:

* ``decode_findings``: the list (a bare object is a one-element list), or
  null when the text is null, empty or not decodable.
* ``label_status``: which of those cases a label is.
* ``primary_*``: the first finding as stored, with defaults per case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cxtriage.schemas import FINDINGS_DDL


def decode_findings(text: Column) -> Column:
    """JSON text -> array of finding structs; a bare object becomes one element.

    Null, empty or undecodable text gives null.  Missing keys are null.
    """
    start = F.regexp_extract(text, r"^\s*([\[{])", 1)
    lists = only_value(text, f"array<{FINDINGS_DDL}>", "[]")
    objects = only_value(text, FINDINGS_DDL, "{}")
    return F.when(start == "[", F.get(lists, 0)).when(start == "{", F.slice(objects, 1, 1)).cast(FINDINGS_DDL)


def only_value(text: Column, ddl: str, end: str) -> Column:
    """``text`` parsed as the first of two array elements, or null if it isn't exactly one JSON value.

    The parser stops after a complete value, whatever follows.  Inside an array
    that ends with the value ``end``, anything behind the text shows: it is no
    JSON, or the number of elements is wrong.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), ddl, {"allowSingleQuotes": "false"})
    # The filter looks at the parsed value without parsing it a second time.
    return F.get(F.filter(F.array(parsed), lambda p: F.size(p) == 2), 0)


def label_status(text: Column, decoded: Column) -> Column:
    """'null', 'invalid', 'empty', 'object' or 'array' for a stored label."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("null"))
        .when(decoded.isNull(), F.lit("invalid"))
        .when(F.size(decoded) == 0, F.lit("empty"))
        .when(F.ltrim(text).startswith("{"), F.lit("object"))
        .otherwise(F.lit("array"))
    )


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    """NaN and +/-Inf become null; other values pass through."""
    return F.when(is_finite(x), x)


def first_finding(decoded: Column) -> Column:
    """Element 0 of the decoded list, or null (never an out-of-range error)."""
    return F.get(decoded, 0)


def primary_level(text: Column, decoded: Column) -> Column:
    """Worklist reading of the first finding's level.

    Missing level counts as 0 and a failed scoring (-1) as 0, so a failure
    stays visible in the worklist; '[]', null and undecodable labels give 0.
    """
    first = first_finding(decoded)
    lvl = F.coalesce(first["severity_level"], F.lit(0))
    return F.when(F.size(decoded) > 0, F.when(lvl == -1, F.lit(0)).otherwise(lvl)).otherwise(
        F.lit(0)
    )


def primary_disease(text: Column, decoded: Column) -> Column:
    """Worklist reading of the first finding's disease.

    '[]' reads as 'No Finding', undecodable text as 'Error', null or empty
    text as null, and a finding without a disease as 'Unknown'.
    """
    first = first_finding(decoded)
    status = label_status(text, decoded)
    return (
        F.when(status == "null", F.lit(None).cast("string"))
        .when(status == "invalid", F.lit("Error"))
        .when(status == "empty", F.lit("No Finding"))
        .otherwise(F.coalesce(first["disease"], F.lit("Unknown")))
    )


def primary_probability(decoded: Column) -> Column:
    """Worklist reading of the first finding's probability (missing or non-finite: 0)."""
    p = first_finding(decoded)["probability"]
    return F.when(is_finite(p), p).otherwise(F.lit(0.0))


def stored_primary(decoded: Column) -> Column:
    """First element of a non-empty list as a struct of level and disease.

    Used by the dashboards: null for '[]' and undecodable labels (those rows
    are skipped), a missing level counts as 0 and a missing disease as
    'Unknown'.  Level -1 is kept as is.
    """
    first = first_finding(decoded)
    return F.when(
        F.size(decoded) > 0,
        F.struct(
            F.coalesce(first["severity_level"], F.lit(0)).alias("level"),
            F.coalesce(first["disease"], F.lit("Unknown")).alias("disease"),
        ),
    )


def max_level(decoded: Column) -> Column:
    """Highest severity level among all findings (null when none)."""
    return F.array_max(F.transform(decoded, lambda f: f["severity_level"]))


def any_at_or_above(decoded: Column, level: int) -> Column:
    """True when any finding, in any position, has a level >= ``level``."""
    return F.coalesce(F.exists(decoded, lambda f: f["severity_level"] >= F.lit(level)), F.lit(False))
