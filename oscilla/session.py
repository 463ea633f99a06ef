"""Where jobs keep the files they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(or a folder passed explicitly), never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = jdir.get() if jdir.isDefined() else None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``root`` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/oscilla/{job}/{uuid.uuid4().hex}"
