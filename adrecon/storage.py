"""Where jobs keep the tables they write when the caller names no target.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and a restarted driver can read it).  Only when the setting
is absent on a local master does the library pick a fresh temporary folder
and register it as the session's checkpoint folder, as a test would.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        if context.getCheckpointDir() is None:
            # Set at runtime rather than at start-up: reliable checkpoints
            # need the folder registered with the context as well.
            context.setCheckpointDir(root)
        return root
    master = context.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs keep their tables and stream checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="adrecon-checkpoints-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return join_path(root, "{0}-{1}".format(name, uuid.uuid4().hex[:12]))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared
    folder, so a lost executor is recovered from storage, not recomputed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_path(root: str, *names: str) -> str:
    """``root`` with ``names`` appended, for local paths and URIs alike."""
    path = root
    for name in names:
        path = path.rstrip("/") + "/" + name if "://" in path else os.path.join(path, name)
    return path
