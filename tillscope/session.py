"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write to the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system such as HDFS or an object store), never to a
machine-local temporary folder, so that a lost executor's work can be recomputed or resumed
elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans at each shuffle: it coalesces
# small partitions, splits skewed join partitions and turns joins against small runtime results
# into broadcasts. The broadcast threshold is Spark's size check: a side is broadcast only when
# its measured or estimated size is below it, and sort-merge join is used beyond it.
#
# Partition sizing: scans split files into 256 MB input partitions and adaptive execution
# coalesces shuffle output toward 256 MB per task, so ``spark.sql.shuffle.partitions`` can be set
# high (for example 8,000 for 100 TB of lines) and is trimmed at runtime to what the data needs.
# Shuffles of sales rows by order and partitioned writes keep that number, so it bounds their memory.
RECOMMENDED_CONF = {
    # Checkpoints written to cut lineage are deleted by Spark once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "tillscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``master`` is left to ``spark-submit`` if None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. Only a local-mode session without it (a developer
    machine or a test) gets a fresh folder of its own, since there every task shares one disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-checkpoint-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints and output"
            )
        root = sc.getCheckpointDir()
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
