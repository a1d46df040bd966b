"""Session set-up and the shared scratch folder used to materialize jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library relies on.  Arrow batches are bounded by
# bytes so that archives and PDFs of very different sizes reach Python in
# slices of predictable memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "paperlake", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is read from the
    session and never invented.  Only a local session without the setting
    gets a fresh local folder, so that tests and laptops work unconfigured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so that jobs can materialize their results")
        root = tempfile.mkdtemp(prefix="paperlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/paperlake/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Upper bound on the bytes of one Arrow batch handed to Python by jobs that
# carry whole archives or PDFs in a column.
BINARY_BATCH_BYTES = 64 * 1024 * 1024


def bound_arrow_batches(spark: SparkSession, max_bytes: int = BINARY_BATCH_BYTES) -> None:
    """Lower ``spark.sql.execution.arrow.maxBytesPerBatch`` to ``max_bytes``.

    Spark's default allows up to 10,000 rows per Arrow batch whatever their
    size; with archives or PDFs in a column that is gigabytes per batch.  A
    smaller value already set by the user is kept.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    try:
        value = int(str(current).rstrip("bB")) if current else None
    except ValueError:
        value = None
    if value is None or value > max_bytes:
        spark.conf.set(key, str(max_bytes))
