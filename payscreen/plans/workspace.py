"""Where jobs keep what they write: under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``). Only a local-mode
session without one gets a private temporary folder; a cluster session without
one is an error, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="payscreen-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never reused, never removed by the library."""
    return f"{checkpoint_root(spark)}/payscreen-work/{name}-{uuid.uuid4().hex}"


_SHIPPED = "payscreen.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session: zip it on the
    driver and let Spark send it to the executors. The checkpoint folder plays no part, so
    any kind of path may be set there."""
    if spark.conf.get(_SHIPPED, None) == "true":
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="payscreen-pkg-"), f"payscreen-{uuid.uuid4().hex}")
    spark.sparkContext.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    spark.conf.set(_SHIPPED, "true")


def utc_session(spark: SparkSession) -> SparkSession:
    """Jobs format timestamps as UTC text; pin the session time zone and make the
    package available to Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark
