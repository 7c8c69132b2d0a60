"""Session-level helpers: the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.gatecraft.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. In local mode, when
    it is unset, a fresh temporary folder is used and registered as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="gatecraft-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).removeprefix("file:")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str, output: str | None = None) -> str:
    """Where a job writes its result files.

    ``output`` wins when given; otherwise ``spark.gatecraft.output.dir``;
    otherwise a folder per job under the shared checkpoint folder.
    """
    if output:
        return output
    base = spark.conf.get(OUTPUT_CONF, None)
    if base:
        return os.path.join(base, name)
    return os.path.join(shared_dir(spark), "gatecraft-output", name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for intermediate tables."""
    return os.path.join(shared_dir(spark), "gatecraft-work", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared folder, deleted at the end with all it holds."""
    folder = scratch_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run the block's queries with these session settings, and restore those from before."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
