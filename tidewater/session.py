"""Session-level helpers: where a job may write its working tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

T = TypeVar("T")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach
    (HDFS, object store). Only in local mode, where driver and executors
    share one machine, is a fresh temporary folder set when nothing is
    configured.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        # setCheckpointDir places RDD checkpoints in a subfolder of the folder
        # it is given; take that folder back.
        current = sc.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidewater-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/tidewater/{purpose}-{uuid.uuid4().hex}"


def run_together(*tasks: Callable[[], T], workers: int = 4) -> list[T]:
    """Run independent Spark actions from a few driver threads; results in task order.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes overlap instead of waiting for each other.
    """
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks)) or 1) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
