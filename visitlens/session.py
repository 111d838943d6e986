"""Session settings and the shared work folder.

Jobs that must write (text outputs, stream checkpoints, incremental state)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes
written state with it. Only a local-mode session may fall back to a
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed around. They are applied only by
# ``recommended_session`` (for local runs and tests); on a cluster the
# operator's own settings win.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (distinct users, visit triples) can outgrow executor heap;
    # RocksDB keeps it on local disk with changelog checkpoints to shared storage.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def recommended_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Only a local-mode session, whose executors share one machine, may fall
    back to a new temporary folder; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write need a folder shared by all executors"
            )
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="visitlens-checkpoints-"))
    return root.rstrip("/")


def fresh_work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's output or state."""
    return f"{checkpoint_root(spark)}/visitlens-{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For tables that several branches of a plan or several passes of a loop
    read; without this each of them would scan and parse the log again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def workers_find_package(spark: SparkSession) -> None:
    """Python workers started from now on find this package where the driver found it."""
    root = str(Path(__file__).resolve().parents[1])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
