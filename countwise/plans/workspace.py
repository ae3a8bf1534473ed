"""Where jobs put their outputs and stream checkpoints.

Every run gets a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so concurrent or repeated runs never collide and a
restarted stream finds its checkpoint on shared storage.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

ROOT_NAME = "countwise"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``), since a
    folder on one machine is not visible to the others. A single-machine
    ``local`` session without one gets a fresh temporary folder, set as its
    checkpoint folder so later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="countwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_name: str | None = None) -> str:
    """The folder for one run of ``job``: a new, unique one, or with
    ``run_name`` always the same one, so a stream restarted under that name
    resumes from its checkpoint."""
    if run_name is None:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        run_name = f"{stamp}-{uuid.uuid4().hex[:10]}"
    elif not run_name or "/" in run_name or run_name.startswith("."):
        raise ValueError(f"run_name must be a plain folder name, not {run_name!r}")
    return f"{shared_root(spark)}/{ROOT_NAME}/{job}/{run_name}"
