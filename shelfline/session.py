"""Session settings the parsers and merges rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every entry point applies.  Timestamps are parsed without relying
# on the session zone, but UTC keeps displayed values and any implicit casts
# consistent with the zone-less UTC columns of every table.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # JSON objects with a repeated key keep the last value, as JSON parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Thousands of listed files are looked up by a few tasks, not by one task for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    _checkpoint_dir(spark)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a local session without one gets a new temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return root or current.get()
    if not root and re.match(r"local(\[|$)", context.master):
        root = tempfile.mkdtemp(prefix="shelfline-")
    if root:
        context.setCheckpointDir(root)
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local session may do without; on a cluster, executors share no local folder.
    """
    root = _checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")
