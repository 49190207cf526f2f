"""Spark session helpers shared by every job.

Jobs take the caller's session; these helpers only build one for command-line use and
locate the shared folder that the cluster names for checkpoints and intermediate tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feedfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and timestamps in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000  # the JVM only interprets methods with more bytecode


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run jobs over tables with dozens of columns as compiled code.

    Spark writes one method for all the columns of a stage, and the JVM never compiles very long
    ones.  Above this limit Spark runs the operators one by one, in short methods, with the same
    results.  The session's own setting comes back afterwards.
    """
    before = spark.conf.get(METHOD_LIMIT, None)
    spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(METHOD_LIMIT)
        else:
            spark.conf.set(METHOD_LIMIT, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, document collections and streaming checkpoints live under it,
    so that any executor can read them after another one is lost.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder set with ``setCheckpointDir``; sessions without a local context have none."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None
