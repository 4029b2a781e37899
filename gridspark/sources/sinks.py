"""Table sinks: appends, idempotent loads, time-partitioned layout, publishing.

Tables are Parquet folders on the shared file system. Writes are task-level
file writes; the only driver-side values are row counts and time bounds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.functions import utc_date
from gridspark.session import reliable_checkpoint


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; any other storage error is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def append_rows(df: DataFrame, target: str, partition_by: list[str] | None = None) -> int:
    """Append a batch to ``target``, keeping duplicates; returns rows written.

    The count comes from an observation on the write itself, so the batch is
    computed once.
    """
    obs = Observation("append_rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return int(obs.get.get("rows", 0))


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the one that sorts first by ``order_by`` (then all columns).

    A min over a struct led by the ordering columns, so it aggregates
    partially on each task and needs no window over a whole key.
    """
    order_by = [c for c in order_by if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def absent_rows(batch: DataFrame, existing: DataFrame | None, keys: list[str],
                ts: str = "ts") -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing``.

    ``existing`` is read only within the batch's time range, which Parquet
    skips row groups and date partitions by.
    """
    if existing is None:
        return batch
    bounds = batch.agg(F.min(F.unix_micros(ts)).alias("lo"),
                       F.max(F.unix_micros(ts)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return batch
    lo, hi = F.timestamp_micros(F.lit(bounds["lo"])), F.timestamp_micros(F.lit(bounds["hi"]))
    known = (existing.where(F.col(ts).between(lo, hi))
             .select(*keys).distinct())
    return batch.join(known, keys, "left_anti")


def insert_if_absent(batch: DataFrame, target: str, keys: list[str], order_by: list[str],
                     existing: DataFrame | None = None, ts: str = "ts") -> int:
    """Idempotent load: append rows whose key is neither stored nor beaten in the batch.

    Within the batch the first row by ``order_by`` wins; stored rows are never
    updated. ``existing`` defaults to the target itself; pass a union when the
    stored table spans several folders. Returns rows written.
    """
    spark = batch.sparkSession
    if existing is None and table_exists(spark, target):
        existing = spark.read.parquet(target)
    winners = first_per_key(batch, keys, order_by)
    new_rows = absent_rows(winners, existing, keys, ts)
    return append_rows(new_rows, target)


def apply_defaults(df: DataFrame, table: str, load_ts=None) -> DataFrame:
    """Shape a batch as the stored ``table``: omitted columns get their default
    (``region`` its default region, anything else NULL), ``ingested_at`` is
    the load time, and columns follow the table's order and types. An
    explicit NULL in a present column is kept.
    """
    schema = schemas.RAW_SCHEMAS[table]
    stamp = F.lit(load_ts) if load_ts is not None else F.current_timestamp()
    cols = []
    for field in schema.fields:
        if field.name == "ingested_at":
            cols.append(stamp.cast("timestamp").alias("ingested_at"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in schemas.DEFAULTS.get(table, {}):
            cols.append(F.lit(schemas.DEFAULTS[table][field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """NULLs per column, in one aggregate pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def enforce_required(df: DataFrame, table: str) -> dict[str, int]:
    """Reject the whole batch (raise) if a NOT NULL column of ``table`` holds a NULL.

    Returns the per-column NULL counts, computed in one aggregate pass.
    """
    required = schemas.REQUIRED[table]
    counts = null_counts(df, required)
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ValueError(f"batch rejected, NULLs in required columns: {bad}")
    return counts


def write_time_partitioned(df: DataFrame, target: str, ts: str = "ts",
                           cluster_by: list[str] | None = None, mode: str = "append") -> None:
    """Lay rows out in one folder per UTC date, sorted by ``cluster_by`` then ``ts``.

    Date folders let time-range reads prune whole days; sorting within files
    gives tight min/max statistics per row group on the clustering columns,
    so per-meter reads skip unrelated row groups. Range partitioning on
    (date, cluster columns, ts) gives each task a contiguous slice, so one
    very large meter is split over several files instead of one task; a
    seeded random last key splits even a large group of identical copies.
    """
    cluster = list(cluster_by or [])
    out = df.withColumn("ts_date", utc_date(ts))
    (out.repartitionByRange("ts_date", *cluster, ts, F.rand(seed=17))
        .sortWithinPartitions("ts_date", *cluster, ts)
        .write.mode(mode).partitionBy("ts_date").parquet(target))


def publish(df: DataFrame, target: str) -> None:
    """Replace a mart in full."""
    df.write.mode("overwrite").parquet(target)


def publish_mart(df: DataFrame, target: str) -> None:
    """Replace a mart in full once all its rows are computed.

    Overwriting deletes the stored rows first, so a mart whose computation fails must fail before that.
    """
    publish(reliable_checkpoint(df), target)


def publish_models(models: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Expose staging models as temporary views and replace marts in full under ``root``.

    Returns where each mart was written.
    """
    written = {}
    for name, df in models.items():
        if name.startswith("stg_"):
            df.createOrReplaceTempView(name)
        else:
            written[name] = f"{root.rstrip('/')}/{name}"
            publish_mart(df, written[name])
    return written
