"""Session settings that the jobs rely on, and checkpoint-folder handling."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime coalescing, skew
# splitting of hot join keys, broadcast conversion by measured size) and UTC
# session time, because order timestamps are stored in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets a join on (user_id, product_id) reuse a user_id partitioning
    # instead of shuffling the large side again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams keep a state per customer or order; this store holds it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "cartwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured.

    It comes from ``spark.checkpoint.dir`` (or an earlier
    ``SparkContext.setCheckpointDir``); ``DataFrame.checkpoint()`` and MLlib's
    ``checkpointInterval`` write there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    path = checkpoint_dir(spark)
    if path:
        return path
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's state inside the shared checkpoint folder."""
    import uuid
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/cartwise-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder when one is configured.

    Without a configured folder the plan is returned unchanged: the data is
    recomputed from its sources on failure, which is always correct.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df


def compact_copy(df, name: str):
    """``df`` written as Parquet to the shared checkpoint folder, if one is configured, and read from there.

    ``cut_lineage`` keeps how rows are partitioned, but writes them whole and uncompressed;
    large tables of many columns take a fraction of that disk here.
    """
    if not checkpoint_dir(df.sparkSession):
        return df
    path = f"{work_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
