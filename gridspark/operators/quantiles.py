"""Exact nearest-rank quantiles per group without gathering a large group in one task.

A very large group (a city-day, a shared meter id) would not fit one task's
buffer, so every group takes its k-th smallest value in two counting passes:

1. Each value gets an order-preserving bucket that does not depend on the
   data (sign, then 16 steps per power of two of the magnitude). Counts per
   (group, bucket) are partial aggregates; a running sum over a group's few
   populated buckets locates the bucket holding rank k and the rank before it.
2. Only values in those buckets are counted per distinct value, and a running
   sum over them picks the exact value.

The largest single piece of state is the number of distinct values inside
one bucket (a ~4% relative range), not the size of the group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.joins import broadcast_if_small
from gridspark.session import reliable_checkpoint

STEPS_PER_OCTAVE = 16
_OFFSET = 1100 * STEPS_PER_OCTAVE


def order_bucket(value) -> F.Column:
    """A long that never decreases as ``value`` grows; 0 for zero."""
    v = F.col(value).cast("double") if isinstance(value, str) else value.cast("double")
    mag = F.floor(F.log2(F.abs(v)) * F.lit(STEPS_PER_OCTAVE)) + F.lit(_OFFSET)
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, float], with_stats: bool = False) -> DataFrame:
    """Per group of ``keys``: n (non-NULL count) and, for each named q, the
    ceil(q * n)-th smallest ``value`` counting repeats (nearest rank).

    Returns keys, ``n`` and one column per name in ``quantiles``, with the
    value's own type; with ``with_stats`` also ``sum``, ``min`` and ``max``.
    Groups whose values are all NULL are absent.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    vals = vals.withColumn("_b", order_bucket("_v"))
    hist = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s"),
                                         F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_c").over(running))
                .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    # One row per group and populated bucket: small, and read three times below.
    hist = reliable_checkpoint(hist)
    picks = []
    for name, q in quantiles.items():
        k = F.ceil(F.lit(Decimal(str(q))) * F.col("_n")).cast("long")
        k = F.greatest(k, F.lit(1))
        picks.append(hist.withColumn("_k", k)
                     .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
                     .select(*keys, F.lit(name).alias("_q"), "_b", "_n", "_k",
                             (F.col("_cum") - F.col("_c")).alias("_before")))
    targets = picks[0]
    for p in picks[1:]:
        targets = targets.unionByName(p)
    needed = targets.select(*keys, "_b").distinct()
    inside = vals.join(broadcast_if_small(needed), [*keys, "_b"], "inner")
    counts = inside.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    cand = counts.join(targets, [*keys, "_b"], "inner")
    by_value = (Window.partitionBy(*keys, "_q").orderBy("_v")
                .rowsBetween(Window.unboundedPreceding, 0))
    cand = cand.withColumn("_cum", F.col("_before") + F.sum("_c").over(by_value))
    chosen = cand.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
    out = chosen.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in quantiles])
    if with_stats:
        stats = hist.groupBy(*keys).agg(F.sum("_s").alias("sum"), F.min("_lo").alias("min"),
                                        F.max("_hi").alias("max"))
        out = out.join(stats, keys)
    return out
