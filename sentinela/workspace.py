"""Where jobs keep checkpoints, side outputs and written tables.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir``, so that an executor or driver restart finds it
again. Only a local-mode session without that setting gets a fresh folder on
the local disk, because there the machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
            "so checkpoints and side outputs survive lost executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="sentinela-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A path for one run of a job, unique so that runs never mix state."""
    return "/".join([checkpoint_root(spark), "sentinela", *parts, uuid.uuid4().hex])
