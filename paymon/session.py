"""Session helpers: the settings the jobs expect and where they keep state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE coalesces the small shuffles of the
# per-minute aggregates and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "paymon",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the monitoring jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All stored timestamps are UTC; render and truncate them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for result tables, stream checkpoints and lineage cuts.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor can reach it, so tables written there survive lost executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; the jobs need a shared folder "
                "for their tables and checkpoints")
        # A local-mode session has a single machine, so a folder of its own is shared.
        root = tempfile.mkdtemp(prefix="paymon-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/paymon/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per context).

    Jobs with Pandas UDFs run library functions on the executors. Where the
    package is not installed there, a zip of it is written to the storage
    root and registered with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import io
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # Written into the shared storage root through the Hadoop file system, so
    # the same code serves local folders and cluster storage alike.
    zip_path = f"{storage_root(spark)}/paymon/pyfiles/{uuid.uuid4().hex}/paymon.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(zip_path)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
