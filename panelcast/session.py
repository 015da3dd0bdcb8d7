"""Session helpers: the shared work folder, fresh output folders and lineage cuts.

Jobs write their tables and checkpoints below the folder that the cluster names
in ``spark.checkpoint.dir``; every run takes a fresh sub-folder so that nothing
written by an earlier run is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "panelcast", **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a private temporary folder, as in tests.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="panelcast-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, below the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/panelcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet below the shared work folder and read back from there."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    The frame is persisted while it is written, so the plan runs once for the
    eager count and the checkpoint write together, not twice.
    """
    work_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
