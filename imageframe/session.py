"""Session-level helpers: table access, shared storage and recommended settings.

Jobs never start or configure a session of their own.  The caller owns the
session; these helpers only read from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit image work at scale.  Arrow batches of encoded images are
# bounded by bytes as well as rows so that a batch of large files cannot
# exhaust a Python worker; AQE re-plans joins and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` or set with
    ``SparkContext.setCheckpointDir``.  When neither is set, a folder below
    the session's warehouse directory (shared storage on a cluster) is
    named as the checkpoint folder and used from then on; a machine-local
    temporary folder is never chosen.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/imageframe-shared")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/imageframe/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop filesystem that holds ``path``, and the path as its object."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish(spark: SparkSession, part: str, target: str) -> None:
    """Give a finished file or folder its name; fails if something is there already."""
    fs, source = hadoop_path(spark, part)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(fs.makeQualified(source), fs.makeQualified(hadoop.Path(target)), no_options)


def arrow_path(uri: str):
    """The Arrow filesystem that holds ``uri``, and the path in it; names may hold spaces and any other character."""
    from urllib.parse import quote

    from pyarrow import fs

    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/imageframe/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and drop its lineage.

    Used where later stages must see exactly the same rows and partitions,
    for example partition-position ranks, and where a lost executor must not
    force a recomputation with a different layout.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, once per application.

    The package is zipped into the shared folder and added with
    ``addPyFile``, as ``--py-files`` would do at submit time.  Clusters that
    install the package on their executors need no shipping at all; set
    ``spark.imageframe.ship=false`` there.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("spark.imageframe.ship", "true") == "false":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{fresh_path(spark, 'code')}/imageframe.zip"
    fs, path = hadoop_path(spark, target)
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Give a Python-heavy stage at least one task per core.

    A large table scans into many partitions and is returned unchanged (no
    shuffle).  A small one, such as a single Parquet row group, would
    otherwise be decoded by a single worker, so it is spread round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
