"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_workspace_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that is removed at exit. On a cluster such a
    folder would be invisible to other machines, so there the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_temp_dir(sc.master)
            )
    return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, giving downstream queries column pruning and accurate size stats."""
    path = new_workspace_path(df.sparkSession, prefix)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitions and the row order within them."""
    get_workspace_dir(df.sparkSession)
    return df.checkpoint()
