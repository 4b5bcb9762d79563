"""Names for working columns beside whatever columns a caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(table: DataFrame) -> str:
    """A name that no column of ``table`` has: it is longer than all of them."""
    return "_" * (1 + max(map(len, table.columns), default=0))
