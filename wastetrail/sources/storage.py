"""A deployment kept as files: tenant documents and the column spec as JSON, event files in their folders.

::

    main_config.json                      {"base_columns": {source name: {"name": ..., "dtype": ...}, ...}}
    customer_config/<any name>.json       one tenant document each
    Rajapinta/<source_container>*.csv     pending event files; processed ones lie in history/ below

Order counts in both kinds of JSON objects that name columns: it is the order of the columns. Each function
returns the table that a deployment of Parquet tables stores under that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.sinks.files import _fs, qualified
from wastetrail.sources.landing import LANDING_ROOT

SPEC_FILE = "main_config.json"
TENANT_FOLDER = "customer_config"
SPEC = ("base_columns map<string, struct<name: string, dtype: string, decimals: int, length: int, "
        "nullable: boolean, default_value: string>>")
TENANT = ("name string, enabled boolean, konserni array<bigint>, source_container string, destination_container string, "
          "file_format string, file_encoding string, exclude_columns array<string>, "
          "extra_columns map<string, struct<name: string, dtype: string, decimals: int>>")
LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def base_columns(spark: SparkSession, root: str) -> DataFrame:
    """The global column spec, numbered in the order of its document."""
    spec = spark.read.schema(SPEC).json(f"{root}/{SPEC_FILE}", multiLine=True, mode="FAILFAST")
    return spec.select(F.posexplode(F.map_entries("base_columns")).alias("place", "c")).select(
        (F.col("place") + 1).alias("position"), F.col("c.key").alias("source_name"), "c.value.*")


def tenant_configs(spark: SparkSession, root: str) -> DataFrame:
    """One row per tenant document."""
    docs = spark.read.schema(TENANT).json(f"{root}/{TENANT_FOLDER}", multiLine=True, mode="FAILFAST")
    extras = F.transform(F.map_entries("extra_columns"), lambda e: F.struct(
        e["key"].alias("source"), e["value"]["name"].alias("name"), e["value"]["dtype"].alias("dtype"),
        e["value"]["decimals"].alias("decimals")))
    return docs.withColumn("extra_columns", extras)


def landing_files(spark: SparkSession, root: str, containers: list[str]) -> DataFrame:
    """The objects directly in the tenants' source containers, paths relative to ``root``.

    Subfolders such as history/ are neither listed nor read. Contents are read only if used.
    """
    folders = [f"{root}/{LANDING_ROOT}{c}" for c in sorted(set(containers))]
    return _files(spark, root, [f for f in folders if _fs(spark, f)[0].exists(_fs(spark, f)[1])])


def named_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Some files of the landing folder, by their paths relative to ``root``."""
    return _files(spark, root, [f"{root}/{p}" for p in paths])


def _files(spark: SparkSession, root: str, addresses: list[str]) -> DataFrame:
    if not addresses:
        return spark.createDataFrame([], LISTING)
    # Characters that would be patterns in a path are meant as they stand.
    literal = [_escaped(a) for a in addresses]
    start = len(qualified(spark, root).rstrip("/")) + 2
    return spark.read.format("binaryFile").load(literal).withColumn("path", F.expr(f"substring(path, {start})"))


def _escaped(path: str) -> str:
    return "".join("\\" + c if c in "\\{}[]*?" else c for c in path)
