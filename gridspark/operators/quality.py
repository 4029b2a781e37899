"""Data checks. Each returns the violating rows; an empty result passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions import elapsed_micros
from gridspark.operators.timeseries import (
    DEFAULT_SLICE,
    INTERVAL_SLICE,
    pair_outages,
    previous_timestamp,
    readings_in_intervals,
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def count_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """One pass over ``df``: a row (column_name, null_rows) per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-NULL values of ``column`` with how often they occur."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match) with their counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_bounds(df: DataFrame, column: str, lo=0, hi=1.5) -> DataFrame:
    """Rows whose ``column`` lies outside the closed range [lo, hi]; NULL passes."""
    c = F.col(column)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi)))


def check_gaps(df: DataFrame, keys: list[str], ts: str = "ts", max_gap_s: int = 20 * 60,
               width: str = DEFAULT_SLICE) -> DataFrame:
    """Rows more than ``max_gap_s`` after the previous row of the same key.

    Returns ts, keys and prev_ts. The first row of each key is never reported.
    """
    d = previous_timestamp(df.select(ts, *keys), keys, ts, "prev_ts", width)
    return (d.where(F.col("prev_ts").isNotNull()
                    & (elapsed_micros("prev_ts", ts) > F.lit(max_gap_s * 1_000_000)))
            .select(ts, *keys, "prev_ts"))


def offline_windows(events: DataFrame, width: str = DEFAULT_SLICE) -> DataFrame:
    """Outage windows: meter_id, offline_ts and recovered_ts (NULL: never closed)."""
    return pair_outages(events, width)


def check_offline_telemetry(telemetry: DataFrame, events: DataFrame,
                            width: str = INTERVAL_SLICE) -> DataFrame:
    """Readings sent strictly inside an outage window of their meter.

    Open windows last forever. A reading inside two windows is reported
    twice; repeated readings once per copy.
    """
    readings = telemetry.select("ts", "meter_id", "city", "power_kw")
    windows = offline_windows(events, width)
    pairs = readings_in_intervals(readings, windows, "meter_id", "ts", "offline_ts",
                                  "recovered_ts", width)
    return pairs.select("ts", "meter_id", "city", "power_kw", "offline_ts", "recovered_ts")
