"""Per-event classification used by the ESRS E5-5 waste figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product groups that mean final disposal: asbestos, landfill waste, mineral wool.
FINAL_DISPOSAL_GROUPS = ["AS", "KAA", "VI"]


def is_hazardous(ewc_code: Column) -> Column:
    """Hazardous when the European Waste Catalogue code holds a literal '*'; null is not."""
    return F.coalesce(ewc_code.contains("*"), F.lit(False))


def is_final_disposal(product_group: Column) -> Column:
    """Final disposal when the product group is exactly one of FINAL_DISPOSAL_GROUPS."""
    return F.coalesce(product_group.isin(FINAL_DISPOSAL_GROUPS), F.lit(False))


def percent_to_fraction(rate: Column) -> Column:
    """Exact decimal percent -> fraction of one (99.99 -> 0.9999)."""
    return (rate.cast("decimal(18,2)") / F.lit(100)).cast("decimal(20,4)")
