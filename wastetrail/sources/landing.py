"""The landing store listing: which objects are pending event files of which tenant.

``landing_files`` is a listing as a binary-file scan gives it (path,
modificationTime, length, content). Listing queries never touch ``content``;
column pruning keeps it out of the scan. A file belongs to a tenant when its
folder is exactly ``Rajapinta/<source_container>``; history files lie one level
deeper, under ``history/``. The folder is derived from the path so the match is
an equi-join against the (broadcast, configuration-sized) tenant table, never a
prefix scan per tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LANDING_ROOT = "Rajapinta/"
HISTORY_FOLDER = "history/"


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*/)[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_event_file(path: Column, length: Column) -> Column:
    """A .csv name (any case) that is not hidden and an object that is not empty."""
    name = name_of(path)
    return (F.lower(name).endswith(".csv") & (length > 0)
            & ~name.startswith("_") & ~name.startswith("."))


def _files_under(landing_files: DataFrame, tenant_configs: DataFrame, subfolder: str) -> DataFrame:
    tenants = tenant_configs.select(
        F.col("name").alias("tenant"),
        F.concat(F.lit(LANDING_ROOT), "source_container", F.lit(subfolder)).alias("folder"))
    files = landing_files.select(
        "path", F.col("modificationTime").alias("modification_time"), "length",
        folder_of(F.col("path")).alias("folder"),
    ).where(is_event_file(F.col("path"), F.col("length")))
    return files.join(F.broadcast(tenants), "folder").drop("folder")


def newest_first() -> Window:
    return Window.partitionBy("tenant").orderBy(F.desc("modification_time"), F.desc("path"))


def pending_files(landing_files: DataFrame, tenant_configs: DataFrame) -> DataFrame:
    """tenant, path, modification_time, length, rank (1 = newest; ties: greater path is newer)."""
    files = _files_under(landing_files, tenant_configs, "")
    return files.select(
        "tenant", "path", "modification_time", "length",
        F.row_number().over(newest_first()).cast("int").alias("rank"))


def latest_file(landing_files: DataFrame, tenant_configs: DataFrame) -> DataFrame:
    """The single file a daily run takes per tenant: the newest pending file."""
    return pending_files(landing_files, tenant_configs).where(F.col("rank") == 1).select(
        "tenant", "path", "modification_time")


def history_files(landing_files: DataFrame, tenant_configs: DataFrame) -> DataFrame:
    """Archived event files directly under each tenant's history/ folder."""
    return _files_under(landing_files, tenant_configs, HISTORY_FOLDER)


def archive_target(path: Column, source_container: Column) -> Column:
    return F.concat(F.lit(LANDING_ROOT), source_container, F.lit(HISTORY_FOLDER), name_of(path))
