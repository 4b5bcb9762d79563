"""Shared inputs of the jobs: stored tables, the base spec and the cleaning plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wastetrail.operators.batch import BatchPlan, FixedNames
from wastetrail.plans.workspace import new_folder
from wastetrail.sources import landing
from wastetrail.sources.configs import BaseColumn, load_base_spec
from wastetrail.sources.tables import Tables


class Deployment:
    """The stored tables of one deployment folder and the plans built over them."""

    def __init__(self, spark: SparkSession, base_dir: str, names: FixedNames = FixedNames(),
                 given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir, given)
        self.names = names

    @cached_property
    def base(self) -> list[BaseColumn]:
        return load_base_spec(self.tables.base_columns)

    @property
    def tenant_configs(self) -> DataFrame:
        return self.tables.tenant_configs

    @property
    def landing_files(self) -> DataFrame:
        return self.tables.landing_files

    @property
    def ledger_rows(self) -> DataFrame:
        return self.tables.ledger_rows

    def pending(self) -> DataFrame:
        return landing.pending_files(self.landing_files, self.tenant_configs)

    def latest(self) -> DataFrame:
        return landing.latest_file(self.landing_files, self.tenant_configs)

    def plan_for(self, files: DataFrame) -> BatchPlan:
        return BatchPlan(files, self.landing_files, self.tenant_configs, self.base, self.names)

    @cached_property
    def pending_plan(self) -> BatchPlan:
        return self.plan_for(self.pending())

    @cached_property
    def checked_plan(self) -> BatchPlan:
        """The pending files parsed once: rows, and each file's status made from them, are written and read back."""
        self.pending_plan.materialize(new_folder(self.spark, "batches"))
        return self.pending_plan
