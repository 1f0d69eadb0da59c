"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate results (round trips, table versions, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a real cluster, so
work survives the loss of an executor. A session without the setting gets one
only through :func:`ensure_checkpoint_dir`, which callers such as tests use
explicitly.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str = "local[*]", app_name: str = "tamis",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, adaptive execution, no UI.

    The number of shuffle partitions stays as the cluster sets it unless one
    is given: adaptive execution merges small partitions but never adds any.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.extraJavaOptions", "-Duser.language=en -Duser.country=US")
        .config("spark.executor.extraJavaOptions", "-Duser.language=en -Duser.country=US")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A session in local mode without the setting gets a private folder; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of the machine.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        configured = ensure_checkpoint_dir(spark)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is set."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or \
        spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = default or tempfile.mkdtemp(prefix="tamis-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tamis-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs (breadth-first search, level-wise key search) so a
    lost executor does not replay every earlier iteration.
    """
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder of shared storage and read back.

    Later steps then read files that survive the loss of an executor, and no
    earlier stage runs twice. The shuffle files of the write are freed as soon as
    it ends, not when the driver next collects garbage.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    return out


def discard(*frames: DataFrame) -> None:
    """Remove the files of frames that :func:`stored` has returned; others are left alone.

    Call it as soon as everything made from them is stored itself, so that a long
    job takes no more room than its largest step.
    """
    for frame in frames:
        if made := _FOLDERS.pop(frame, None):
            spark = frame.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, so that Python tasks can import it.

    Nothing needs to be installed on the workers, and the driver may start in
    any folder. The package is added once per application.
    """
    application = spark.sparkContext.applicationId
    if application in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent, name = os.path.split(package)
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tamis-code-"), name), "zip",
                                  parent, name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(application)


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))
