"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every feedlake job relies on: UTC time, adaptive execution with
# skew handling, and duplicate JSON keys resolved the way the lake's parser does.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Lower-cased header maps keep the value of the last original name.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Response bodies reach hundreds of kilobytes: keep Arrow batches small, in bytes too, as a Python worker holds
    # a batch several times over while it parses.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedlake`` importable by Python workers (as ``--py-files`` would).

    The per-body parsers run inside executor Python processes, which do not
    see the driver's ``sys.path``; the package is zipped once per application
    and added to every executor's path.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedlake-code-"), "feedlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings feedlake needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def local_session(app: str = "feedlake", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder of its own; a cluster
    session must name one, since executors cannot see a machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/rdd")
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    path = tempfile.mkdtemp(prefix="feedlake-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system; nothing below it is listed."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


# On a local disk a checksum file beside each file doubles the time of making it. Archived bodies and records have digests of their own.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# So many tasks at most write the folders that one source has for a day.
TASKS_PER_PARENT = 4


def write_folders(df, path: str, folders: list[str], form: str, replace: bool = True, order: tuple[str, ...] = (), **options) -> None:
    """Write rows into one folder for each value of the columns ``folders``, in one file unless an option splits it.

    ``replace`` says that some of these folders may exist, whose files are then replaced. Spark does that folder by folder on
    the driver, so it is left out where nothing has been written yet. Making a file or folder takes longer than filling it, so
    tasks are not merged by the size of their rows, and folders with the same first two columns go to a few tasks only,
    each of which makes the folders above them once.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    share = F.pmod(F.xxhash64(*folders), F.lit(TASKS_PER_PARENT))
    dealt = df.repartition(tasks, *folders[:2], share).sortWithinPartitions(*folders, *order)
    writer = dealt.write.mode("overwrite" if replace else "append").partitionBy(*folders).format(form)
    writer.options(partitionOverwriteMode="dynamic", **WITHOUT_CHECKSUM_FILES, **options).save(path)


def materialize(df):
    """Write a frame to the shared checkpoint folder and continue from the copy.

    This cuts the logical plan (later actions do not re-plan or recompute the
    lineage) and keeps the data safe if executors are lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
