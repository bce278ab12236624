"""Spark session settings and the shared folder jobs store their state in."""

from __future__ import annotations

import hashlib
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution to re-plan shuffles at run time and
# split skewed partitions, UTC session time, and Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "phreatic",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it in ``spark.checkpoint.dir``.

    Models, feature caches and stream progress are stored below it so that they survive
    a lost executor or a restarted driver.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        live = spark.sparkContext.getCheckpointDir()
        if live:
            root = live.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for state kept by this library."""
    return "/".join([shared_root(spark), "phreatic", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``checkpoint()`` and tree-model checkpointing use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_path(spark, "checkpoints"))


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table in the shared folder and read it.

    Unlike a checkpoint the table has a known size, by which Spark chooses later joins, and a later
    job reads only the columns it needs.
    """
    path = shared_path(rows.sparkSession, name, uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint(*values: object) -> str:
    """Short stable digest of parameters, used to name stored state."""
    text = json.dumps(values, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]
