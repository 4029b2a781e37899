"""The strain index without the weather: each ratio as it would be at the usual temperature of its hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions import hour_of_day, strain_level
from gridspark.plans import marts
from gridspark.session import reliable_checkpoint


def adjust_for_temperature(strain: DataFrame) -> DataFrame:
    """``strain`` rows (bucket, strain_ratio, statewide_temp_c) with ``adjusted_ratio`` and ``adjusted_level``.

    One slope of strain against temperature is fitted for all hours of day by least squares, each hour having its
    own level; what the slope explains is taken out. Rows without a ratio or a temperature get NULL and NORMAL.
    """
    case = F.col("strain_ratio").isNotNull() & F.col("statewide_temp_c").isNotNull()
    cases = strain.where(case).groupBy(hour_of_day("bucket").alias("hour")).agg(
        F.avg("statewide_temp_c").alias("usual"), F.count("*").alias("n"),
        F.covar_pop("statewide_temp_c", "strain_ratio").alias("together"), F.var_pop("statewide_temp_c").alias("spread"))
    hours = reliable_checkpoint(cases)  # at most 24 rows
    slope = hours.agg(F.try_divide(F.sum(F.col("n") * F.col("together")), F.sum(F.col("n") * F.col("spread")))).first()[0] or 0.0
    adjusted = F.when(case, F.col("strain_ratio") - F.lit(slope) * (F.col("statewide_temp_c") - F.col("usual")))
    return (strain.withColumn("hour", hour_of_day("bucket")).join(F.broadcast(hours.select("hour", "usual")), "hour", "left")
            .select("bucket", "strain_ratio", adjusted.alias("adjusted_ratio"))
            .withColumn("adjusted_level", strain_level(F.col("adjusted_ratio").cast("decimal(38,18)"))))


def temperature_adjusted_strain(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute strain index, adjusted to the usual temperature of each hour of day."""
    return adjust_for_temperature(reliable_checkpoint(marts.grid_strain_frame(spark, root)))
