"""Stream sources, triggers and the keyed update log used by streaming tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridspark.session import use_utc
from gridspark.sources import sinks


def stream_source(spark: SparkSession, folder: str, schema: StructType,
                  name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``name_glob``).

    The fixed schema means a new file can never change the stream's types.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def with_trigger(writer: DataStreamWriter, once: bool, interval_s: int) -> DataStreamWriter:
    """Process what is available and stop, or run every ``interval_s`` seconds."""
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval_s} seconds")


class KeyedLog:
    """A table kept current by update-mode micro-batches.

    Each micro-batch's changed rows are written to their own folder
    ``_batch=<id>`` (overwritten if the batch is retried, so a replay after a
    failure writes the same rows once). The current table is the newest row
    per key, a partial aggregate over the log. ``compact`` writes that
    current table as a snapshot; later reads combine the newest snapshot with
    only the batches after it, which partition pruning skips to.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshots = f"{self.path}_snapshots"

    def write(self, df: DataFrame, batch_id: int, compact_every: int = 100) -> None:
        """Log one micro-batch; every ``compact_every`` batches, snapshot the table."""
        df.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            self.compact(df.sparkSession)

    def _snapshot(self, spark: SparkSession) -> int | None:
        if not sinks.table_exists(spark, self.snapshots):
            return None
        try:
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self.snapshots)
            fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            done = [st.getPath().getName() for st in fs.listStatus(path)]
            ids = [int(n.split("=", 1)[1]) for n in done
                   if n.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                       f"{self.snapshots}/{n}/_SUCCESS"))]
        except Exception:
            # No JVM gateway: read without a snapshot, which gives the same rows.
            return None
        return max(ids) if ids else None

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest row of each key; with ``before``, as it was before that micro-batch."""
        if not sinks.table_exists(spark, self.path):
            return None
        log = spark.read.parquet(self.path)
        upto = self._snapshot(spark)
        if before is not None:
            log = log.where(F.col("_batch") < before)
        if upto is not None and (before is None or upto < before):
            base = spark.read.parquet(f"{self.snapshots}/upto={upto}").withColumn(
                "_batch", F.lit(upto).cast(log.schema["_batch"].dataType))
            log = base.unionByName(log.where(F.col("_batch") > upto))
        cols = [c for c in log.columns if c not in self.keys and c != "_batch"]
        newest = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in cols])).alias("_n")
        return log.groupBy(*self.keys).agg(newest).select(
            *self.keys, *[F.col(f"_n.{c}").alias(c) for c in cols])

    def compact(self, spark: SparkSession) -> int | None:
        """Snapshot the current table as of the newest logged batch; returns that batch id."""
        if not sinks.table_exists(spark, self.path):
            return None
        upto = spark.read.parquet(self.path).agg(F.max("_batch")).first()[0]
        if upto is None or upto == self._snapshot(spark):
            return upto
        snapshot = self.current(spark)
        snapshot.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto
