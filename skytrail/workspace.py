"""Shared folders and small file-system checks through Spark's own readers.

Jobs that write layers on the way to a result keep them under the session's
``spark.checkpoint.dir``: on a cluster that setting names a folder every
executor shares (HDFS, object storage), never a machine-local one. Each run
takes a fresh sub-folder, so a rerun never reads a half-written layer and a
stream's checkpoint always travels with its own output.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Where streaming jobs keep their layers and checkpoints from run to run.
LAYERS_DIR_KEY = "spark.skytrail.layers.dir"


class WorkspaceNotConfigured(RuntimeError):
    """The session names no shared folder for intermediate output."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` in this session, or
    else the checkpoint folder set on its SparkContext.

    A local session without either gets a temporary folder, which becomes its
    checkpoint folder; on a cluster that would not be shared, so it is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None  # a remote session has no SparkContext to ask
        else:
            if not root and spark.sparkContext.master.partition("[")[0] == "local":
                spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skytrail-"))
                root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            f"Set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster; "
            "layers and stream checkpoints are written below it."
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of a job
    (logged, so that the layers a job leaves behind can be found)."""
    folder = f"{shared_root(spark)}/skytrail/{name}-{uuid.uuid4().hex[:12]}"
    logging.getLogger("skytrail").info("%s writes below %s", name, folder)
    return folder


def layer_folder(spark: SparkSession, name: str) -> str:
    """The lasting folder of a job's layers and checkpoint below the one that
    ``spark.skytrail.layers.dir`` names; without that setting, a fresh folder."""
    root = spark.conf.get(LAYERS_DIR_KEY, None)
    return f"{root.rstrip('/')}/{name}" if root else fresh_folder(spark, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Spark's own file listing (no
    job runs; any file system Spark reads works, over Spark Connect too)."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise
    return True


def write_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def normalized(path: str) -> str:
    """A path in one spelling, to compare two paths: no trailing slash, local
    paths absolute and without the ``file:`` scheme."""
    p = path.rstrip("/")
    for scheme in ("file://", "file:"):
        if p.startswith(scheme):
            p = p[len(scheme):]
            break
    if "://" not in p:
        p = os.path.normpath(os.path.abspath(p))
    return p
