"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. A
    local session without the setting gets a fresh folder of its own, which
    is also registered as the checkpoint directory of the context.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and job output"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the checkpoint folder.

    Used before a job overwrites a path that ``df`` still reads from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner falls back to a
    shuffle join (and adaptive execution may still broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
