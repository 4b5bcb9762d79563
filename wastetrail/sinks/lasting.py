"""What lasts from one daily run to the next: the ledger and the log of archived files.

``spark.wastetrail.state`` names the folder. Every finished run adds a numbered
record with the manifest of its ledger and all moves so far. The log is written
last and marks the record as complete, so a run that fails leaves the earlier
record current. Of two runs that start from the same record only the first can
add its own; the other one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.sinks.files import _fs
from wastetrail.sinks.ledger_store import LedgerSnapshot

STATE_CONF = "spark.wastetrail.state"


class LastingState:
    """The records below one folder, as they are when a run starts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder.rstrip('/')}/daily"
        fs, root = _fs(spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        numbers = sorted(int(n) for n in names if n.isdigit())
        self.number = max(numbers, default=0) + 1
        complete = [n for n in numbers if fs.exists(_fs(spark, f"{self.folder}/{n}/archive/_SUCCESS")[1])]
        self.latest = f"{self.folder}/{complete[-1]}" if complete else None

    @classmethod
    def configured(cls, spark: SparkSession) -> "LastingState | None":
        folder = spark.conf.get(STATE_CONF, None)
        return cls(spark, folder) if folder else None

    def ledger(self, base: list[tuple[str, str]] = ()) -> LedgerSnapshot | None:
        """The ledger that the last complete run left; None before the first."""
        return LedgerSnapshot.load(self.spark, f"{self.latest}/ledger", base) if self.latest else None

    def moves(self) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.latest}/archive") if self.latest else None

    def save(self, ledger: LedgerSnapshot, moves: DataFrame) -> None:
        ledger.save(f"{self.folder}/{self.number}/ledger")
        moves.write.mode("errorifexists").parquet(f"{self.folder}/{self.number}/archive")
