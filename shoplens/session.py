"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC session time, adaptive execution (skew-join
# splitting, partition coalescing), no speculative task copies (which would repeat
# model calls), and streaming state kept in RocksDB on local disk rather than on the
# executor heap, since the de-duplication and running-total streams keep every key.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming state or stage outputs write under it.
    """
    return ensure_checkpoint_dir(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    On a local session (tests, a laptop) without ``spark.checkpoint.dir``, a new
    temporary folder is created and registered as the checkpoint folder first; a
    cluster session must name a shared folder itself.
    """
    import uuid

    return f"{ensure_checkpoint_dir(spark)}/shoplens/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialized(df, options: dict[str, str] | None = None):
    """Write an intermediate that several branches or jobs read, once, as Parquet under
    the shared checkpoint folder, and continue from the written copy.

    Without it each reader would recompute it from the raw facts. One write job is
    needed (``checkpoint()`` would compute the plan twice, once to count and once to
    save), and the copy is read back with its real size, column pruning and filter
    pushdown. It lives on shared storage, so it survives the loss of the executors
    that wrote it. As Spark knows the size of the copy in bytes, it broadcasts a small one
    in a join and shuffles a large one. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.options(**(options or {})).parquet(path)
    return spark.read.parquet(path)
