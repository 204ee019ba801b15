"""Session helpers: shared scratch space and lookup sizing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, object store), and
    a cluster session that names none is refused. Only a local session (``local[...]``
    master) without one gets a private temporary folder, set as its checkpoint directory
    so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="starforge-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, name: str) -> str:
    """Location of one input table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
