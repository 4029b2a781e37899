"""The data checks over staging and marts, the quality report, and the gated model build.

Checks return violating rows. The quality report counts them per check and
grades each pass, warn or error; the model build publishes a mart only when
no error-level check of its inputs or of the mart itself failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from gridspark import schemas
from gridspark.functions import as_double, utc_text
from gridspark.operators import quality
from gridspark.plans import marts, staging
from gridspark.session import run_dir, warehouse_dir
from gridspark.sources import sinks, tables

# Not-null checks the models declare: (model, column).
NOT_NULL = [
    ("stg_grid_conditions", "ts"), ("stg_grid_conditions", "region"),
    ("stg_weather", "ts"), ("stg_weather", "city"),
    ("stg_meter_telemetry", "ts"), ("stg_meter_telemetry", "meter_id"),
    ("stg_meter_events", "ts"), ("stg_meter_events", "meter_id"), ("stg_meter_events", "event_type"),
    ("fct_grid_strain", "bucket"), ("fct_grid_strain", "strain_level"),
    ("fct_demand_weather", "hour"), ("fct_demand_weather", "city"),
    ("fct_demand_weather", "demand_weather_id"),
    ("fct_meter_health", "meter_id"),
]

# Identifying column of each mart.
UNIQUE = [("fct_grid_strain", "bucket"), ("fct_demand_weather", "demand_weather_id"),
          ("fct_meter_health", "meter_id")]

# Accepted values: (model, column, values).
ACCEPTED = [("stg_meter_events", "event_type", schemas.EVENT_TYPES),
            ("fct_grid_strain", "strain_level", schemas.STRAIN_LEVELS)]

# Whole-model checks: (model, test, severity, staging models it reads).
MODEL_TESTS = [
    ("stg_grid_conditions", "strain_ratio_bounds", "error", ["stg_grid_conditions"]),
    ("stg_grid_conditions", "no_grid_gaps", "warn", ["stg_grid_conditions"]),
    ("stg_meter_telemetry", "no_telemetry_from_offline_meters", "error",
     ["stg_meter_telemetry", "stg_meter_events"]),
]

# Staging models each mart reads.
MART_INPUTS = {
    "fct_grid_strain": ["stg_grid_conditions", "stg_weather"],
    "fct_demand_weather": ["stg_meter_telemetry", "stg_weather"],
    "fct_meter_health": ["stg_meter_telemetry", "stg_meter_events"],
}

REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("column_name", StringType()),
    StructField("test", StringType()), StructField("failures", LongType()),
    StructField("status", StringType()),
])


# ------------------------------------------------------------ check builders

def required_columns(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for the 15 declared not-null columns: one aggregate per model."""
    parts = []
    for model in dict.fromkeys(m for m, _ in NOT_NULL):
        cols = [c for m, c in NOT_NULL if m == model]
        parts.append(quality.count_nulls(models[model], cols)
                     .select(F.lit(model).alias("model"), "column_name",
                             F.col("null_rows").cast("long").alias("null_rows")))
    return _union(parts)


def mart_keys_unique(built: dict[str, DataFrame]) -> DataFrame:
    """Repeated identifying values of each mart, as text."""
    parts = []
    for model, column in UNIQUE:
        c = F.col(column)
        text = utc_text(c) if column == "bucket" else c.cast("string")
        parts.append(quality.check_unique(built[model].select(text.alias(column)), column)
                     .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                             F.col(column).alias("value"), "occurrences"))
    return _union(parts)


def event_types(models: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists for event types and strain levels."""
    parts = []
    for model, column, values in ACCEPTED:
        if model not in models:
            continue
        parts.append(quality.check_accepted_values(models[model], column, values)
                     .select(F.lit(model).alias("model"), F.col(column).alias("value"),
                             "occurrences"))
    return _union(parts)


def strain_ratio_bounds(stg_grid: DataFrame) -> DataFrame:
    return (quality.check_bounds(stg_grid, "strain_ratio", 0, 1.5)
            .select("ts", "region", as_double("strain_ratio").alias("strain_ratio")))


def grid_gaps(stg_grid: DataFrame) -> DataFrame:
    return quality.check_gaps(stg_grid, ["region"], "ts", 20 * 60)


def offline_telemetry(stg_telemetry: DataFrame, stg_events: DataFrame) -> DataFrame:
    return quality.check_offline_telemetry(stg_telemetry, stg_events)


def _status(report: DataFrame) -> DataFrame:
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("test") == "no_grid_gaps", F.lit("warn"))
              .otherwise(F.lit("error")))
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn("status", status)


def _only(models: dict[str, DataFrame], names) -> dict[str, DataFrame]:
    return {k: v for k, v in models.items() if k in names}


def _not_null_counts(models: dict[str, DataFrame]) -> DataFrame:
    keep = [(m, c) for m, c in NOT_NULL if m in models]
    parts = []
    for model in dict.fromkeys(m for m, _ in keep):
        cols = [c for m, c in keep if m == model]
        parts.append(quality.count_nulls(models[model], cols)
                     .select(F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"),
                             F.col("null_rows").cast("long").alias("failures")))
    return _union(parts)


def _accepted_counts(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    keep = [(m, c, v) for m, c, v in ACCEPTED if m in models]
    rows = event_types(models).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))
    keys = spark.createDataFrame([(m, c) for m, c, _ in keep], "model string, column_name string")
    return (keys.join(rows, "model", "left")
            .select("model", "column_name", F.lit("accepted_values").alias("test"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))


def staging_checks(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Failures and status of the 12 checks on the staging models."""
    whole = _union([
        _count_as(strain_ratio_bounds(frames["stg_grid_conditions"]),
                  "stg_grid_conditions", "strain_ratio_bounds"),
        _count_as(grid_gaps(frames["stg_grid_conditions"]), "stg_grid_conditions", "no_grid_gaps"),
        _count_as(offline_telemetry(frames["stg_meter_telemetry"], frames["stg_meter_events"]),
                  "stg_meter_telemetry", "no_telemetry_from_offline_meters"),
    ])
    return _status(_union([_not_null_counts(frames), _accepted_counts(spark, frames), whole]))


def mart_checks(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """Failures and status of the 11 checks on the marts."""
    uniq_rows = mart_keys_unique(built).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("failures"))
    uniq_keys = spark.createDataFrame([(m, c) for m, c in UNIQUE], "model string, column_name string")
    uniq = (uniq_keys.join(uniq_rows, ["model", "column_name"], "left")
            .select("model", "column_name", F.lit("unique").alias("test"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    return _status(_union([_not_null_counts(built), uniq, _accepted_counts(spark, built)]))


def quality_counts(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Failure count and status of all 23 checks, as one small DataFrame."""
    frames = _only(models, [m for m in models if m.startswith("stg_")])
    built = _only(models, MART_INPUTS)
    return staging_checks(spark, frames).unionByName(mart_checks(spark, built))


def _count_as(violations: DataFrame, model: str, test: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(model).alias("model"), F.lit("").alias("column_name"), F.lit(test).alias("test"),
        "failures")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blocking_checks(report_rows: list[dict]) -> dict[str, list[str]]:
    """Error-level checks that withhold each mart.

    A mart's own failed checks block it. A failed staging check blocks every
    mart that reads all the staging models the check reads.
    """
    reads = {t: r for _, t, _, r in MODEL_TESTS}
    blocked: dict[str, list[str]] = {m: [] for m in MART_INPUTS}
    for row in report_rows:
        if row["status"] != "error":
            continue
        label = f"{row['model']}.{row['column_name']}.{row['test']}"
        if row["model"] in MART_INPUTS:
            blocked[row["model"]].append(label)
            continue
        needs = reads.get(row["test"], [row["model"]])
        for mart, inputs in MART_INPUTS.items():
            if all(n in inputs for n in needs):
                blocked[mart].append(label)
    return {m: sorted(v) for m, v in blocked.items()}


# ----------------------------------------------------------------------- jobs

def _models(spark: SparkSession, frames: dict[str, DataFrame], materialize: bool,
            counts: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Staging frames plus the three marts built from them. With ``materialize`` each mart is
    written once to a run folder (its row count observed on the write), so
    every check reads it without recomputing it."""
    built = marts.build_marts(frames)
    if materialize:
        scratch = run_dir(spark, "marts")
        for name, df in built.items():
            rows = sinks.append_rows(df, f"{scratch}/{name}")
            if counts is not None:
                counts[name] = rows
            built[name] = spark.read.parquet(f"{scratch}/{name}")
    return {**frames, **built}


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in each not-null column of the staged tables and the marts."""
    return required_columns(_models(spark, staging.staged(spark, root), materialize=False))


def check_mart_keys_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of each mart's identifying column."""
    frames = staging.staged(spark, root)
    return mart_keys_unique(marts.build_marts(frames))


def check_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event types and strain levels outside their accepted lists."""
    frames = staging.staged(spark, root)
    built = marts.build_marts(frames)
    return event_types({**frames, "fct_grid_strain": built["fct_grid_strain"]})


def check_strain_ratio_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Staged grid rows whose ratio lies outside [0, 1.5]."""
    return strain_ratio_bounds(staging.stage_grid_conditions(tables.grid_conditions(spark, root)))


def check_grid_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Grid rows more than 20 minutes after their region's previous row (a warning)."""
    return grid_gaps(staging.stage_grid_conditions(tables.grid_conditions(spark, root)))


def check_offline_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Readings sent while their meter was offline; open outages last forever."""
    return offline_telemetry(staging.stage_meter_telemetry(tables.meter_telemetry(spark, root)),
                             staging.stage_meter_events(tables.meter_events(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the 23 checks, store the report (replaced in full) and return it."""
    report = quality_counts(spark, _models(spark, staging.staged(spark, root), materialize=True))
    target = f"{warehouse_dir(spark, root)}/quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def gated_build(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Builds the marts from ``frames`` and publishes those that pass their checks.

    Exposes the four staging views and checks staging first; then builds
    each mart once into a run folder and checks it; stores the quality
    report; and overwrites a published mart in full only when no error-level
    check blocks it, leaving a withheld mart's stored version untouched.
    Returns one row per mart (rows, published, withheld_by) and the marts as
    built, published or not.
    """
    staging.expose_views(frames)
    staged_report = [r.asDict() for r in staging_checks(spark, frames).collect()]
    counts: dict[str, int] = {}
    built = _only(_models(spark, frames, materialize=True, counts=counts), MART_INPUTS)
    mart_report = [r.asDict() for r in mart_checks(spark, built).collect()]
    report_rows = staged_report + mart_report
    report_target = f"{warehouse_dir(spark, root)}/quality_report"
    (spark.createDataFrame(report_rows, REPORT_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(report_target))
    blocked = blocking_checks(report_rows)
    published = {m: built[m] for m in MART_INPUTS if not blocked[m]}
    sinks.publish_models({**frames, **published}, marts.mart_path(spark, root, "").rstrip("/"))
    out = [(mart, counts[mart], not blocked[mart], ",".join(blocked[mart])) for mart in MART_INPUTS]
    schema = StructType([StructField("mart", StringType()), StructField("rows", LongType()),
                         StructField("published", BooleanType()),
                         StructField("withheld_by", StringType())])
    return spark.createDataFrame(out, schema), built


def transform_models(spark: SparkSession, root: str) -> DataFrame:
    """Whole model build with the quality gate: per mart its rows and what withheld it."""
    return gated_build(spark, root, staging.staged(spark, root))[0]
