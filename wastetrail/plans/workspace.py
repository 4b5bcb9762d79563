"""Where jobs write: snapshots, reports, exports and run records.

Jobs write below one shared folder. It is ``spark.wastetrail.workspace`` when
set, else a ``wastetrail`` folder inside the cluster's checkpoint folder
(``spark.checkpoint.dir``), so every executor sees the same files. Each run
writes into new folders and never removes what another run wrote.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

WORKSPACE_CONF = "spark.wastetrail.workspace"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM never compiles a method of more bytes than this, but interprets it for every row.
COMPILED_METHOD_BYTES = 8000


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def workspace_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder shared by all executors")
        # Local mode runs on one machine, so a private folder there is shared by every task.
        ckpt = tempfile.mkdtemp(prefix="wastetrail-")
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt.rstrip("/") + "/wastetrail"


def run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the workspace for one run's output."""
    return "/".join([workspace_root(spark), *parts, run_id()])


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as many short methods, which the JVM compiles, instead of one that it interprets."""
    limit = spark.conf.get(METHOD_LIMIT_CONF)
    spark.conf.set(METHOD_LIMIT_CONF, str(min(int(limit), COMPILED_METHOD_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_CONF, limit)


def persist(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back, cutting the lineage.

    A lost executor then recomputes from the written files, not from the
    whole upstream plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with compiled_methods(df.sparkSession):
        writer.parquet(path)
    return read_partitioned(df.sparkSession, path, partition_by or [])


def read_partitioned(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame:
    """Read a table whose folders carry text columns; '007' stays text instead of turning into 7."""
    df = spark.read.parquet(path)
    if all(df.schema[c].dataType == StringType() for c in partition_by):
        return df
    kinds = [StructField(f.name, StringType()) if f.name in partition_by else f for f in df.schema]
    return spark.read.schema(StructType(kinds)).parquet(path)
