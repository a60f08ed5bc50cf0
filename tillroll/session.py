"""Spark session helpers: building a session and locating shared folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tillroll.output.dir"

# Settings every job relies on: adaptive execution re-plans joins (broadcast of a
# side that proves small at run time, skew splitting) and coalesces shuffle output.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is only set when given; on a cluster it comes from spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; a job fails instead of falling back
    to a folder that only one machine can see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Root folder for published tables and documents.

    ``spark.tillroll.output.dir`` when set, else the SQL warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed.

    On a cluster the package is installed on the executors or shipped with
    ``--py-files``; a session started from a source checkout instead points
    its workers at the checkout.  Called before building a Python function.
    """
    import tillroll

    root = os.path.dirname(os.path.dirname(os.path.abspath(tillroll.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
