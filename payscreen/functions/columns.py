"""Column expressions shared by the operators.

Time helpers work on microseconds since the epoch, so hours, days and weekdays
are UTC whatever the session time zone is. All helpers return built-in Spark
expressions (whole-stage code generation), except :func:`json_quote`, which
needs a vectorised Python helper for per-character escaping.
"""

from __future__ import annotations

import datetime as _dt
import hmac
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(value: str | _dt.datetime | None) -> _dt.datetime | None:
    """Parse an instant given as text or datetime; naive values are taken as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def midnight_minus(as_of: _dt.datetime, days: int) -> _dt.datetime:
    """Midnight (UTC) of the date of ``as_of``, minus ``days`` days."""
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - _dt.timedelta(days=days)


def micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def floor_micros(c: str | Column, unit: int) -> Column:
    """Microseconds of ``c`` rounded down to a multiple of ``unit`` (epoch aligned)."""
    m = micros(c)
    return m - F.pmod(m, F.lit(unit))


def epoch_index(c: str | Column, unit: int) -> Column:
    """Exact integer index of the ``unit``-wide epoch-aligned slot holding ``c``."""
    return (floor_micros(c, unit) / F.lit(unit)).cast("long")


def utc_truncate(c: str | Column, unit: int) -> Column:
    """Timestamp truncated to an epoch-aligned unit (HOUR, DAY, 5 * MINUTE, ...)."""
    return F.timestamp_micros(floor_micros(c, unit))


def utc_date(c: str | Column) -> Column:
    return F.date_from_unix_date(epoch_index(c, DAY).cast("int"))


def utc_hour(c: str | Column) -> Column:
    m = micros(c)
    return ((F.pmod(m, F.lit(DAY)) - F.pmod(m, F.lit(HOUR))) / F.lit(HOUR)).cast("int")


def utc_weekday(c: str | Column) -> Column:
    """Day of week with Monday = 0 (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_index(c, DAY) + F.lit(3), F.lit(7)).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; null when any coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # least() skips nulls, so guard explicitly: any missing coordinate gives null.
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0)))))


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half up on its decimal value (Spark's ``round`` is HALF_UP)."""
    return F.round(c, places)


def safe_pct(num: Column, den: Column, places: int = 2) -> Column:
    return F.round(F.lit(100.0) * num / F.nullif(den, F.lit(0)), places)


def blank(c: str | Column) -> Column:
    """True when the value is null or the empty string (spaces count as present)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def _quote_one(v):
    if v is None:
        return None
    return json.dumps(v, ensure_ascii=True)


@F.pandas_udf(T.StringType())
def json_quote(s: pd.Series) -> pd.Series:
    """JSON string literal of each value, non-ASCII escaped as \\uXXXX; null stays null."""
    return s.map(_quote_one, na_action="ignore").where(s.notna(), None)


def json_or_null(c: Column) -> Column:
    """The JSON literal of a string, or the text ``null`` for null."""
    return F.coalesce(json_quote(c), F.lit("null"))


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message`` (RFC 2104).

    The key travels inside the function. As an argument of built-in functions it could be read
    in the query plan, and so in event logs."""

    @F.pandas_udf(T.StringType())
    def sign(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(key.encode(), text.encode(), "sha256").hex(), na_action="ignore")

    return sign(message)
