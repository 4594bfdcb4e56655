"""Session helpers: settings the jobs rely on and where lineage cuts are kept."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Timestamps are zone-free (TIMESTAMP_NTZ), so the
# session zone only matters for clock reads; UTC keeps them reproducible.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Streaming state (one entry per incident id ever seen) lives on local
    # disk in RocksDB instead of the executor heap, and is checkpointed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "sirenflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change after start
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named in `spark.checkpoint.dir`.

    On a cluster this must be a shared filesystem every executor can reach.
    Only when the session names none (local runs and tests) a fresh local
    folder is made and recorded in the session.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder the executors can reach")
        current = tempfile.mkdtemp(prefix="sirenflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def cut_lineage(df):
    """Materialise a DataFrame into the reliable checkpoint folder.

    Used before a job overwrites a table it also reads, and after long
    iterative plans. Survives executor loss because the files live in the
    shared checkpoint folder, not in executor memory.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Scratch:
    """Intermediate tables of one job, as Parquet in the shared checkpoint folder.

    `save` runs a plan once and returns a reader of its rows, so later steps
    neither repeat it nor depend on the executors that ran it. The shuffle
    files behind a saved table are released as soon as it is written. The
    folder is this object's own and goes when the application ends.
    """

    _RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.deleteOnExit(path)
        self._saved = 0

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        self._saved += 1
        path = f"{self.root}/{self._saved}"
        before = self.spark.conf.get(self._RELEASE, None)
        self.spark.conf.set(self._RELEASE, "true")
        try:
            df.write.options(**options).parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(self._RELEASE)
            else:
                self.spark.conf.set(self._RELEASE, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_older(self, keep: int = 1) -> None:
        """Remove this job's saved tables but the newest `keep`; nothing may read them any more."""
        for n in range(1, self._saved - keep + 1):
            self._fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{n}"), True)
