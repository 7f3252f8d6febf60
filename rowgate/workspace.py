"""Where jobs keep their intermediate state.

Lineage cuts, stream progress and model files live under the folder the
cluster names in ``spark.checkpoint.dir``, which is shared storage on a real
cluster.  Only when a session has no such setting (a local test session, for
example) is one chosen under the session's warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowgate.sources.tables import Namespace


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably into the session's shared checkpoint folder.

    The rows are written once and later reads start from them, so a lost
    executor never forces the plan before the cut to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rowgate/{label}-{uuid.uuid4().hex[:12]}"


def run_namespace(label: str, catalog: str = "spark_catalog") -> Namespace:
    """A fresh namespace for one run, so runs never share tables."""
    return Namespace(catalog, f"rg_{label}_{uuid.uuid4().hex[:10]}")
