"""SparkSession settings the engine is tuned for."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, ANSI arithmetic, adaptive execution with skew-join
# splitting, and the UI kept off for batch runs.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.timestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Top-n per group keeps a partial top-n before the shuffle up to this n (sample quotas are 2000).
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(ENGINE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for durable intermediate state under the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder. Only a local session
    without one gets a private folder, so tests and single-machine runs still work.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running " + name)
        import tempfile

        base = tempfile.mkdtemp(prefix="marketlens-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    base = base.rstrip("/")
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a job keeps its state between runs over the same source folder."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark, name).rsplit('/', 1)[0]}/{name}-state-{key}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; other errors than its absence are raised."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a private folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    work_dir(spark, "checkpoints")
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Cut a long lineage with a reliable checkpoint in the session's checkpoint folder.

    The rows are persisted while the checkpoint is written, so the lineage runs once rather than
    once for the eager count and again for the checkpoint files.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
