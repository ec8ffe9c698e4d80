"""Session helpers: building a session for scripts and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution re-plans shuffles at run time
# (partition coalescing and skew splitting), which matters because one sender, one
# mailbox or one subject can hold a large share of all mail.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication, running counts) can exceed memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "mailyard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep durable progress write below it. It is read
    from the session (``spark.checkpoint.dir``); the library never invents a
    machine-local folder, because executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # In local mode the driver is the only machine, so a fresh local folder is shared.
        directory = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds table files yet.

    Only a missing or still empty folder counts as no table. Files that can't be read
    make the table's reader fail later, instead of passing for an empty table here.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return False
    names = [status.getPath().getName() for status in files.listStatus(target)]
    return any(name[0] not in "._" or "=" in name for name in names)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the stored copy.

    Used where a result is both written and returned, or reused across rounds, so its
    plan runs once and later steps read the stored rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, compressed, to a fresh table in the shared checkpoint folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
