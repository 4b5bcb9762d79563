"""Jobs over tenant documents and the column spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.plans.context import Deployment
from wastetrail.sources import configs


def tenant_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tenant documents as one joinable dimension, with the export format resolved."""
    return configs.tenant_dimension(Deployment(spark, base_dir).tenant_configs)


def select_tenants(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    """Enabled tenants, optionally narrowed to requested names."""
    return configs.select_tenants(Deployment(spark, base_dir).tenant_configs, names)


def resolve_column_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tenant's effective spec: base columns merged with its extras, in processing order."""
    d = Deployment(spark, base_dir)
    return configs.resolve_column_specs(d.tenant_configs, d.base)


def group_allow_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenant-group membership for isolation checks."""
    return configs.group_allow_list(Deployment(spark, base_dir).tenant_configs)


def resolve_manual_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each manual run request as the tenants it runs, in run order, or a rejection."""
    d = Deployment(spark, base_dir)
    return configs.resolve_manual_requests(d.tables.run_requests, d.tenant_configs)


def validate_tenant_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings for tenant documents that cannot run."""
    return configs.validate_tenant_configs(Deployment(spark, base_dir).tenant_configs)
