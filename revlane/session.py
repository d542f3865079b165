"""Where a job may write: the shared checkpoint folder and the table lake.

Spark clusters name a shared, fault-tolerant folder in ``spark.checkpoint.dir``.
Jobs cut lineage with ``DataFrame.checkpoint()`` there and keep the tables they
publish in a lake folder, ``spark.revlane.lake.dir`` when it is set, otherwise
a ``revlane-lake`` folder inside the one that ``spark.checkpoint.dir`` names, so
that a later session finds them.  Only a
local-mode session with no checkpoint setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "spark.revlane.lake.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="revlane-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables that jobs publish."""
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark gives each session a subfolder of its own for checkpoints; the lake must outlive it.
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return root.rstrip("/") + "/revlane-lake"


def lake_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([lake_dir(spark), *parts])


def scoped(name: str, folder: str) -> str:
    """A lake name for state kept about one input folder (ledgers, stream checkpoints).

    Jobs over different input folders in one session keep separate state;
    re-running a job over the same folder finds and resumes its state.
    """
    import hashlib

    return f"{name}_{hashlib.md5(folder.rstrip('/').encode()).hexdigest()[:10]}"
