"""Session settings and shared scratch locations."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution for
# runtime join choice, partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "bizmetrics", extra: dict | None = None) -> SparkSession:
    """A session with the settings above; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Other session settings for what is run inside; DataFrames that run later are planned without them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> dict[str, str]:
    """Settings under which a task gets about ``rows_per_task`` of ``rows`` rows after a shuffle.

    For work whose memory follows the rows of a task: with them it does not grow with
    the table. There are never fewer partitions than the session asks for, and small ones are not joined again.
    """
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {"spark.sql.shuffle.partitions": str(max(own, math.ceil(rows / rows_per_task))),
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``)
    to a folder every executor can reach. Only a local-mode session without one
    gets a fresh folder of its own, because there the machine is the cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running incremental jobs")
    root = tempfile.mkdtemp(prefix="bizmetrics-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder, for jobs that read a costly result several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
