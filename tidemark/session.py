"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution and a UTC session zone."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep progress write below it.  The setting is
    read from the session; deployments must set it to a shared filesystem.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private
        # folder of this run serves as its checkpoint folder.
        import tempfile
        path = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def materialize(df, compression: str = "snappy"):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    For inputs that several branches of one job consume: they read the
    written copy instead of recomputing it, the copy survives the loss of
    executors, and Parquet keeps it compressed and column-prunable.  The copy
    is removed when the application ends.
    """
    import uuid
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tidemark-tables/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
