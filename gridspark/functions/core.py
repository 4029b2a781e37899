"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. Time arithmetic works on microseconds since the epoch and
never depends on the session time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark import schemas

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_micros(width: str) -> int:
    """'5 minutes', '1 hour', '30 seconds' or '1 day' as microseconds."""
    number, unit = width.split()
    unit = unit.rstrip("s")
    return int(number) * MICROS[unit]


def time_bucket(ts, width: str = "5 minutes") -> Column:
    """Floor a timestamp to a multiple of ``width`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros(width))))


def time_slice(ts, width: str = "1 hour") -> Column:
    """Index of the ``width`` slice holding ``ts``; used to split hot keys."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(width_micros(width))).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS["day"])).cast("int"))


def hour_of_day(ts) -> Column:
    """UTC hour 0..23 of ``ts``."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS["hour"])), F.lit(24)).cast("int")


def utc_text(ts) -> Column:
    """``ts`` as 'yyyy-MM-dd HH:mm:ss' in UTC (the session zone is pinned to UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def safe_ratio(a, b) -> Column:
    """``a / b``; NULL when ``b`` is 0 or NULL, never an error."""
    return F.try_divide(_col(a), _col(b))


def strain_level(ratio, elevated: str = schemas.ELEVATED_AT,
                 critical: str = schemas.CRITICAL_AT) -> Column:
    """CRITICAL from ``critical``, ELEVATED from ``elevated``, else NORMAL (NULL too).

    Compare exact decimals: pass the decimal mean, not a double, so that a
    mean of exactly 0.9 reads as CRITICAL.
    """
    # The mean of thirds can end a digit below the exact value.
    r = F.round(_col(ratio), 18)
    return (F.when(r >= F.lit(Decimal(critical)), F.lit("CRITICAL"))
            .when(r >= F.lit(Decimal(elevated)), F.lit("ELEVATED"))
            .otherwise(F.lit("NORMAL")))


def surrogate_key(hour, city, sep: str = "|") -> Column:
    """Text key of an (hour, city) row: '2026-07-06 13:00:00+00|Estervale'."""
    return F.concat(utc_text(hour), F.lit("+00"), F.lit(sep), _col(city))


def elapsed_micros(start, end) -> Column:
    """``end - start`` in whole microseconds (a long)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_seconds(start, end) -> Column:
    """``end - start`` in seconds with the microseconds kept, as a double."""
    return (elapsed_micros(start, end).cast("decimal(20,0)") / F.lit(1_000_000)).cast("double")


def expected_readings(span_us, offline_us, interval_s: int = schemas.TELEMETRY_INTERVAL_S) -> Column:
    """``max(span - offline, 0) / interval + 1`` with spans in microseconds.

    Exact decimal arithmetic; the result is fractional and at least 1.
    """
    active = F.greatest(_col(span_us) - F.coalesce(_col(offline_us), F.lit(0)), F.lit(0))
    return active.cast("decimal(20,0)") / F.lit(interval_s * 1_000_000) + F.lit(1)


def parse_utc(text) -> Column:
    """Read a zone-less ISO time such as '2026-07-06T13:00' as a UTC instant."""
    zoned = F.concat(_col(text), F.lit("Z"))
    return F.coalesce(
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mmX")),
        F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def shift_time(ts, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds (negative moves back)."""
    return _col(ts) + F.make_dt_interval(secs=F.lit(seconds))


def expected_power_kw(temp_c, base: float = 0.82, slope: float = 0.325,
                      setpoint: float = 24.0) -> Column:
    """Demand a temperature implies: ``base + slope * max(0, temp - setpoint)``."""
    excess = F.greatest(F.lit(0.0), _col(temp_c).cast("double") - F.lit(setpoint))
    return F.lit(base) + F.lit(slope) * excess


def as_double(c) -> Column:
    """Cast a computed measure to double for output."""
    return _col(c).cast("double")
