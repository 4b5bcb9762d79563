"""Access to the stored Parquet tables of a deployment.

A deployment keeps one Parquet dataset per table under a base folder:
``tenant_configs``, ``base_columns``, ``landing_files``, ``ledger_rows`` and
``run_requests``. Every job takes that folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy handles on the stored tables of one base folder; those in ``given`` are used instead of stored ones."""

    def __init__(self, spark: SparkSession, base_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.given = given or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.given[name] if name in self.given else read_table(self.spark, self.base_dir, name)
