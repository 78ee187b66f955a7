"""Session settings and the shared working folder.

Jobs that materialise intermediate results or write tables put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage (HDFS, S3, ...) so any executor can read what another wrote.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for.  AQE re-plans joins and coalesces
# shuffle partitions from runtime sizes; skew-join splitting handles hot join
# keys; the runtime bloom filter prunes the large side of selective joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files go once no DataFrame needs them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "freshtable",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``master`` is only needed outside ``spark-submit`` (for example in tests:
    ``local[8]``).  ``conf`` holds further Spark settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers (once per context).

    Jobs that run Arrow or pandas code in tasks need the package on the
    executors.  On a cluster, ship it with the application (``spark-submit
    --py-files freshtable.zip`` or an installed wheel).  In local mode the
    package folder is zipped and added with ``addPyFile``, so workers started
    from any folder can import it.
    """
    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED or not _is_local(spark):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="freshtable-pkg-")
    archive = shutil.make_archive(os.path.join(zip_dir, "freshtable"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(ident)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On
    a cluster it must be set.  In local mode, where every task runs in one
    process on one machine, a fresh temporary folder is used when unset.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        folder = tempfile.mkdtemp(prefix="freshtable-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and cut its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once instead of once for the job and again for the checkpoint files.  The
    result survives lost executors and keeps its partitions and their order.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def estimated_bytes(df: DataFrame, unknown: int) -> int:
    """The optimizer's size estimate of ``df``, or ``unknown`` where it has none.

    Spark reports an unknown size as (nearly) ``Long.MaxValue``.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return unknown if size >= 1 << 62 else size


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/freshtable/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
