"""Time-series operators: resampling, forward windows, as-of pairing,
interval joins, previous-row lookups and sessions.

Ordered per-key operators (previous timestamp, outage pairing, sessions,
interval joins) never put a whole key into one window partition: a single
meter id such as a factory-default id can hold a large share of all rows.
They work on time slices of each key, ``(key, slice)``, so a hot key is
spread over as many tasks as it has slices, and then stitch the slices
together through a small per-slice summary (one row per key and slice).
Repeated copies of a row are collapsed by partial aggregation before any
shuffle, so a large group of copies never reaches one task either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions import elapsed_seconds, time_bucket, time_slice
from gridspark.functions.core import width_micros
from gridspark.operators.joins import broadcast_if_small
from gridspark.session import reliable_checkpoint

SLICE = "_slice"

# Slice width of the per-key ordered operators, at any input size.
DEFAULT_SLICE = "10 minutes"

# Slice width that intervals are cut into; they may last for days.
INTERVAL_SLICE = "1 hour"


def _carry_from_earlier_slices(summary: DataFrame, keys: list[str], value: str,
                               agg, out: str) -> DataFrame:
    """For each (keys, slice) row, aggregate ``value`` over the key's earlier slices."""
    w = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn(out, agg(value).over(w)).select(*keys, SLICE, out)


def previous_timestamp(df: DataFrame, keys: list[str], ts: str = "ts", out: str = "prev_ts",
                       width: str = DEFAULT_SLICE, count: str | None = None,
                       keep_slice: bool = False) -> DataFrame:
    """Distinct (keys, ts) rows with the latest earlier ``ts`` of the same key.

    Equivalent to ``lag(ts)`` over each key's distinct timestamps. Rows are
    first deduplicated with partial aggregation, so repeated copies of one
    reading collapse on each task before any shuffle; the distinct rows are
    then windowed on (keys, time slice). The first row of a slice takes the
    last timestamp of the key's previous non-empty slice, from a per-slice
    summary computed from the input with partial aggregation (a small
    shuffle). ``count`` names an optional column of input rows per ts.
    """
    raw = df.select(*keys, ts, time_slice(ts, width).alias(SLICE))
    d = raw.groupBy(*keys, SLICE, ts).agg(F.count(F.lit(1)).alias(count or "_rows"))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts)
    d = d.withColumn("_prev_in_slice", F.lag(ts).over(w))
    summary = raw.groupBy(*keys, SLICE).agg(F.max(ts).alias("_slice_max"))
    carry = _carry_from_earlier_slices(summary, keys, "_slice_max", F.max, "_carry")
    out_df = (d.join(carry, [*keys, SLICE], "left")
              .withColumn(out, F.coalesce("_prev_in_slice", "_carry"))
              .drop("_prev_in_slice", "_carry"))
    if count is None:
        out_df = out_df.drop("_rows")
    return out_df if keep_slice else out_df.drop(SLICE)


def sessionize(df: DataFrame, keys: list[str], gap_seconds: float, ts: str = "ts",
               out: str = "session_start", width: str = DEFAULT_SLICE,
               count: str = "rows") -> DataFrame:
    """Distinct (keys, ts) rows labelled with the start of their session.

    A session starts at a key's first timestamp and at every timestamp more
    than ``gap_seconds`` after the previous one. ``count`` holds the input
    rows sharing each (keys, ts).
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    d = previous_timestamp(df, keys, ts, "_prev", width, count, keep_slice=True)
    d = d.withColumn(
        "_start",
        F.when(F.col("_prev").isNull()
               | ((F.unix_micros(ts) - F.unix_micros("_prev")) > F.lit(gap_us)), F.col(ts)))
    w = Window.partitionBy(*keys, SLICE).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_start_in_slice", F.max("_start").over(w))
    summary = d.groupBy(*keys, SLICE).agg(F.max("_start").alias("_slice_start"))
    carry = _carry_from_earlier_slices(summary, keys, "_slice_start", F.max, "_carry")
    return (d.join(carry, [*keys, SLICE], "left")
            .withColumn(out, F.coalesce("_start_in_slice", "_carry"))
            .drop("_prev", "_start", "_start_in_slice", "_carry", SLICE))


def pair_outages(events: DataFrame, width: str = DEFAULT_SLICE,
                 offline: str = "offline", online: str = "online") -> DataFrame:
    """Forward as-of pairing of outages with recoveries.

    Each distinct (meter_id, ts) of an event typed exactly ``offline`` pairs
    with the earliest event typed exactly ``online`` of the same meter with a
    strictly later ts; ``recovered_ts`` is NULL when there is none. Several
    offlines before one online all pair with it.

    Events are deduplicated per (meter, ts) with partial aggregation, so
    repeated copies collapse before any shuffle, then windowed on (meter,
    time slice). Within a slice a descending running minimum over online
    times of strictly later rows gives the answer (so an online at the same
    instant does not close the outage). An outage with no recovery in its own slice takes the earliest
    online of the meter's later slices, from a per-slice summary built with
    partial aggregation. Returns meter_id, offline_ts, recovered_ts.
    """
    typed = (events.where(F.col("event_type").isin(offline, online))
             .select("meter_id", "ts", "event_type", time_slice("ts", width).alias(SLICE)))
    is_on = F.col("event_type") == online
    marks = (typed.groupBy("meter_id", SLICE, "ts")
             .agg(F.max((F.col("event_type") == offline).cast("int")).alias("_has_off"),
                  F.max(is_on.cast("int")).alias("_has_on")))
    w = (Window.partitionBy("meter_id", SLICE).orderBy(F.desc("ts"))
         .rowsBetween(Window.unboundedPreceding, -1))
    marks = marks.withColumn("_next_on", F.min(F.when(F.col("_has_on") == 1, F.col("ts"))).over(w))
    summary = typed.groupBy("meter_id", SLICE).agg(F.min(F.when(is_on, F.col("ts"))).alias("_own"))
    later = (Window.partitionBy("meter_id").orderBy(F.desc(SLICE))
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumn("_carry", F.min("_own").over(later)).select("meter_id", SLICE, "_carry")
    return (marks.where(F.col("_has_off") == 1)
            .join(carry, ["meter_id", SLICE], "left")
            .select("meter_id", F.col("ts").alias("offline_ts"),
                    F.coalesce("_next_on", "_carry").alias("recovered_ts")))


def outage_log(events: DataFrame, width: str = DEFAULT_SLICE) -> DataFrame:
    """``pair_outages`` plus ``duration_s`` (seconds, microseconds kept)."""
    return pair_outages(events, width).withColumn(
        "duration_s", elapsed_seconds("offline_ts", "recovered_ts"))


def readings_in_intervals(readings: DataFrame, windows: DataFrame, key: str = "meter_id",
                          ts: str = "ts", start: str = "offline_ts", end: str = "end_ts",
                          width: str = INTERVAL_SLICE, span_us: tuple[int, int] | None = None) -> DataFrame:
    """Interval join: pairs of a reading and a window of the same key with start < ts < end.

    ``end`` may be NULL for a window that never closes. Windows are cut into
    the time slices they cover, open ones up to the key's last reading, and
    joined to readings on (key, slice), so the work grows with the readings
    and the covered slices rather than readings times windows of a key.
    ``span_us`` gives the earliest and latest reading time where they are
    known: then only the part of a window within them is cut into slices.
    """
    if span_us is None:
        last = readings.groupBy(key).agg(F.max(ts).alias("_last_reading"))
        win = (windows.join(last, key, "inner").withColumn("_lo", F.col(start))
               .withColumn("_hi", F.coalesce(F.col(end), F.col("_last_reading"))))
    else:
        first, last = (F.timestamp_micros(F.lit(us)) for us in span_us)
        win = (windows.where((F.col(start) < last) & (F.col(end).isNull() | (F.col(end) > first)))
               .withColumn("_lo", F.greatest(F.col(start), first))
               .withColumn("_hi", F.least(F.col(end), last)))
    win = (win.where(F.col("_hi") > F.col(start))
           .withColumn(SLICE, F.explode(F.sequence(time_slice("_lo", width), time_slice("_hi", width)))))
    # Name-based join: window columns get a prefix so no column is ambiguous
    # even when both sides descend from the same tables.
    wcols = [c for c in windows.columns if c != key]
    win = win.select(F.col(key).alias("_w_key"), F.col(SLICE).alias("_w_slice"),
                     *[F.col(c).alias(f"_w_{c}") for c in wcols])
    # Windows cut into slices are few next to the readings: materialize them
    # once, then broadcast after a size check so the readings are not
    # shuffled at all.
    win = broadcast_if_small(reliable_checkpoint(win))
    r = readings.withColumn("_r_slice", time_slice(ts, width))
    cond = ((F.col(key) == F.col("_w_key")) & (F.col("_r_slice") == F.col("_w_slice"))
            & (F.col(ts) > F.col(f"_w_{start}"))
            & (F.col(f"_w_{end}").isNull() | (F.col(ts) < F.col(f"_w_{end}"))))
    return r.join(win, cond, "inner").select(
        *readings.columns, *[F.col(f"_w_{c}").alias(c) for c in wcols])


def resample_mean(spark: SparkSession, df: DataFrame, ts: str, value_cols: list[str],
                  width: str = "5 minutes", out_ts: str = "bucket") -> DataFrame:
    """Dense resample: mean of each value column per ``width`` bucket.

    Every bucket from the first to the last is present; empty ones hold
    NULLs. Means skip NULL values. The dense grid is generated by
    ``spark.range`` from two scalars, so it is built in parallel.
    """
    us = width_micros(width)
    means = (df.withColumn(out_ts, time_bucket(ts, width))
             .groupBy(out_ts)
             .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in value_cols]))
    bounds = df.agg(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return means
    lo = bounds["lo"] - bounds["lo"] % us
    hi = bounds["hi"] - bounds["hi"] % us
    grid = spark.range(lo, hi + 1, us).select(F.timestamp_micros("id").alias(out_ts))
    return grid.join(means, out_ts, "left")


def forward_window_avg(values: DataFrame, ts: str, value: str, width: str = "1 hour",
                       step: str = "5 minutes", out: str = "mean") -> DataFrame:
    """Mean of ``value`` over rows with start <= ts < start + width, per ``step``-aligned start.

    Spark's sliding ``window`` assigns each row to the width/step windows that
    contain it; grouping by the window start gives every aligned start's
    forward mean, with an exact decimal mean for decimal inputs.
    """
    return (values.where(F.col(value).isNotNull())
            .groupBy(F.window(ts, width, step).start.alias("start"))
            .agg(F.avg(value).alias(out)))


def latest_per_key(df: DataFrame, keys: list[str], ts: str, cols: list[str]) -> DataFrame:
    """The row with the largest ``ts`` per key, as keys + ``latest_ts`` + ``cols``.

    A max over a struct whose first field is ``ts``: a partial aggregate, so a
    hot key never lands whole in one task.
    """
    top = F.max(F.struct(F.col(ts).alias("_t"), *[F.col(c) for c in cols])).alias("_top")
    return df.groupBy(*keys).agg(top).select(
        *keys, F.col("_top._t").alias("latest_ts"), *[F.col(f"_top.{c}").alias(c) for c in cols])
