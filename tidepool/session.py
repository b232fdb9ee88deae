"""Session-level helpers: where jobs may write their own intermediate files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged files, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...), so the setting is
    read from the session and never invented. A local-mode session without the setting
    gets a fresh local folder, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder; jobs stage files and "
                    "checkpoint iterative plans there"
                )
            root = tempfile.mkdtemp(prefix="tidepool-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def scratch_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidepool/{job}/{uuid.uuid4().hex}"
