"""Column expressions shared by every job."""

from gridspark.functions.core import (
    as_double,
    elapsed_seconds,
    elapsed_micros,
    expected_power_kw,
    expected_readings,
    hour_of_day,
    parse_utc,
    safe_ratio,
    shift_time,
    strain_level,
    surrogate_key,
    time_bucket,
    time_slice,
    utc_date,
    utc_text,
)
