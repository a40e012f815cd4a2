"""Session settings the cleaning jobs rely on, and where jobs keep their state.

Two settings matter for correctness rather than speed:

* ``spark.sql.variant.allowDuplicateKeys`` must be true so that a JSON object
  that repeats a key keeps its last occurrence (as a streaming JSON reader
  does) instead of failing to parse.
* ``spark.sql.session.timeZone`` should be UTC: ingest dates and hours are
  UTC by definition.

Streaming checkpoints, sink folders and lineage cuts live under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be set
by the deployment (a distributed file system path); only a local-mode session
without one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keys seen so far outgrow the memory of an executor, so streaming state lies on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators depend on; idempotent."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh temporary folder is created and registered; a cluster
    session without the setting is refused, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="recordsmith-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run; writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
