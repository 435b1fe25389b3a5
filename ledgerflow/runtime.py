"""Where jobs keep their intermediate and stored data.

Jobs cut lineage with written staging tables and keep warehouses in the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors. Only a local session without that setting gets a fresh private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ledgerflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's warehouse, under the shared folder."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/ledgerflow-runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block; those from before are put back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
