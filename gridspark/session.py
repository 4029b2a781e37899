"""Session settings and shared storage locations.

All jobs compute in UTC: bucket edges, calendar days and key texts are UTC.
Files a job writes go below the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), so that
lineage cuts and stored tables survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every job calls this first."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only when the session names none (a local test session) is a fresh local
    folder created and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="gridspark-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several later steps read, so
    they are computed once; the files survive the loss of an executor.
    """
    spark = df.sparkSession
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    elif sc is None:
        shared_dir(spark)
    return df.checkpoint(eager=True)


def root_tag(root: str) -> str:
    """A short folder name that tells inputs apart."""
    base = os.path.basename(os.path.normpath(root)) or "root"
    place = root.rstrip("/") if "://" in root else os.path.abspath(root)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def store_dir(spark: SparkSession) -> str | None:
    """The folder that ``spark.gridspark.store`` names, or None.

    Loads and streams append to tables there, and every job reads them
    together with the landed ones.
    """
    configured = spark.conf.get("spark.gridspark.store", None)
    return configured.rstrip("/") if configured else None


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """Stable folder for the tables a job stores for the input under ``root``.

    Re-running a job on the same input reuses this folder, which is what
    makes idempotent loads and full-replace marts observable.
    """
    return f"{store_dir(spark) or shared_dir(spark) + '/gridspark-warehouse'}/marts/{root_tag(root)}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job (streams, scratch tables)."""
    return f"{shared_dir(spark)}/gridspark-runs/{name}-{uuid.uuid4().hex[:12]}"
