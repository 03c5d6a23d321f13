"""Time columns: ingest time from an object id, waiting time and priority score.

Waiting time and score are computed on whole seconds with integer
arithmetic, so the result is exact and the same on every engine:

    hours_waiting  = floor((wait_s + 180) / 360) / 10
    priority_score = floor((72000 * level + wait_s + 36) / 72) / 100

which is ``level * 10 + hours * 0.5`` rounded half up to two decimals.
Because the score only depends on ``72000 * level - ingested_at`` the
order of a worklist does not change as the clock moves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cxtriage.schemas import LOCAL_UTC_OFFSET_HOURS

_HEX24 = r"^[0-9a-fA-F]{24}$"


def ingest_time(object_id: Column) -> Column:
    """UTC insert time held in the first 4 bytes of a 24-hex-digit object id.

    Any other id (legacy ids, nulls) gives null.
    """
    secs = F.conv(F.substring(object_id, 1, 8), 16, 10).cast("long")
    return F.when(object_id.rlike(_HEX24), F.timestamp_seconds(secs))


def utc_text_to_timestamp(text: Column) -> Column:
    """Naive ISO text read as a UTC time, whatever the session time zone; bad text gives null."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def local_text_to_timestamp(text: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Naive ISO text in the reading room's local time read as an instant."""
    return F.concat(text, F.lit(f"+{offset_hours:02d}:00")).try_cast("timestamp")


def as_of_literal(as_of: str | _dt.datetime) -> Column:
    """A timestamp literal for the query clock, given as naive UTC text or datetime."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return utc_text_to_timestamp(F.lit(as_of))


def wait_seconds(ts: Column, as_of: Column) -> Column:
    """Whole seconds from ``ts`` to ``as_of``; 0 when ``ts`` is null."""
    return F.coalesce(F.unix_seconds(as_of) - F.unix_seconds(ts), F.lit(0).cast("long"))


def hours_waiting(wait_s: Column) -> Column:
    """Waiting hours rounded half up to one decimal."""
    return F.floor((wait_s + 180) / 360).cast("double") / 10.0


def priority_score(level: Column, wait_s: Column) -> Column:
    """``level * 10 + hours * 0.5`` rounded half up to two decimals."""
    return F.floor((level.cast("long") * 72000 + wait_s + 36) / 72).cast("double") / 100.0


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def local_date(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of a timestamp in the reading room's fixed offset from UTC."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(ts) + offset_hours * 3600) / 86400).cast("int"))


def local_day_bounds(start: str | None, end: str | None, offset_hours: int = LOCAL_UTC_OFFSET_HOURS):
    """UTC bounds [start, end + 1 day) for inclusive local dates; None when open."""
    lo = hi = None
    if start:
        d = _dt.datetime.fromisoformat(start) - _dt.timedelta(hours=offset_hours)
        lo = d.strftime("%Y-%m-%d %H:%M:%S")
    if end:
        d = _dt.datetime.fromisoformat(end) + _dt.timedelta(days=1) - _dt.timedelta(hours=offset_hours)
        hi = d.strftime("%Y-%m-%d %H:%M:%S")
    return lo, hi


def _epoch(text: str) -> int:
    return int(_dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc).timestamp())


def object_id_range(id_col: Column, lo: str | None, hi: str | None) -> Column:
    """A superset test on the object id itself for ingest times in [lo, hi).

    The first 8 hex digits of an object id are its insert time, so a time
    range is a range of id text.  Stated on the stored column, it reaches
    the Parquet scan and skips row groups by their id statistics.  Capitals
    sort before small letters, so a range from the lower bound in capitals to
    the upper one in small letters holds every spelling; the exact test on the
    decoded time still follows.
    """
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (id_col >= F.lit(f"{_epoch(lo):08X}"))
    if hi is not None:
        inside = inside & (id_col < F.lit(f"{_epoch(hi):08x}"))
    return inside


def filter_date_range(df, ts_col: str, start: str | None = None, end: str | None = None, id_col: str | None = None):
    """Keep rows whose UTC ``ts_col`` falls in the local days [start, end].

    With ``id_col`` (the object id the time was decoded from) the range is
    also stated on the id, so the scan can skip data outside it.
    """
    lo, hi = local_day_bounds(start, end)
    if id_col is not None and (lo is not None or hi is not None):
        df = df.filter(object_id_range(F.col(id_col), lo, hi))
    if lo is not None:
        df = df.filter(F.col(ts_col) >= as_of_literal(lo))
    if hi is not None:
        df = df.filter(F.col(ts_col) < as_of_literal(hi))
    return df


def wall_clock(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) of an instant at a fixed offset from UTC.

    The session time zone only cancels out, so the result does not depend on it.
    """
    zone = "UTC" if offset_hours == 0 else f"{offset_hours:+03d}:00"
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def iso_local_text(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """ISO text (no zone, microseconds) of a timestamp at a fixed offset from UTC."""
    return F.date_format(wall_clock(ts, offset_hours), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
