"""Where jobs keep their outputs and state.

Jobs never invent a machine-local folder: they work under the shared folder the cluster names
in ``spark.checkpoint.dir`` (read from the running session), so that files written by one
executor are visible to all and survive the loss of any of them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; an error if the cluster names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared root: ``{root}/ledgerline/{parts...}``."""
    return "/".join([shared_root(spark), "ledgerline", *[p.strip("/") for p in parts]])
