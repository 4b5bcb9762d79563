"""Build small deployments (the five stored tables) from rows a test writes.

All tenant names, keys, companies and values in these helpers and tests are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession

BASE = [
    # position, source name, display name, dtype, decimals, length
    (1, "TAPWeightGuid", "TapahtumaId", "string", None, 255),
    (2, "PRTName", "Asiakasryhma", "string", None, 255),
    (3, "TAPAsnro", "Asiakasnro", "string", None, 50),
    (4, "PARDName1", "Tyhjennyskohde", "string", None, 1050),
    (5, "PARDName4", "Osoite", "string", None, 1050),
    (6, "TAPPvm", "Pvm", "string", None, 50),
    (7, "TAPKlo", "Kello", "string", None, 50),
    (8, "TAPTyyppi", "Tyyppi", "string", None, 50),
    (9, "TAPNimi", "Nimike", "string", None, 255),
    (10, "TYPTRyhma", "Tuoteryhma", "string", None, 50),
    (11, "TAPMaara", "Maara", "float", 2, None),
    (12, "TAPHinta", "Hinta", "float", 2, None),
    (13, "TAPKasit", "Jkmaksu", "float", 2, None),
    (14, "TAPPaino", "Paino", "float", 3, None),
    (15, "TAPYht", "Yhteensa", "float", 2, None),
    (16, "TAPKierPros", "Materiaalihyotyaste", "float", 2, None),
    (17, "TAPHyoPros", "Energiahyotyaste", "float", 2, None),
    (18, "TAPOJHK", "Kasittelytapa", "string", None, 50),
    (19, "TAPJKoodi", "EWCkoodi", "string", None, 50),
    (20, "PARConcern", "Konserninumero", "string", None, 50),
    (21, "PARMark", "Viite", "string", None, 255),
    (22, "PARName1", "Maksaja", "string", None, 255),
    (23, "TAPKaatop", "VopKoodi", "string", None, 50),
    (24, "TAPKaatopDefinition", "Vastaanottopaikka", "string", None, 255),
]
SOURCES = [b[1] for b in BASE]
DISPLAY = [b[2] for b in BASE]

TENANT_SCHEMA = ("name string, enabled boolean, konserni array<bigint>, source_container string, "
                 "destination_container string, file_format string, file_encoding string, "
                 "extra_columns array<struct<source:string,name:string,dtype:string,decimals:int>>, "
                 "exclude_columns array<string>")
LEDGER_TYPES = {"Maara": "decimal(16,2)", "Hinta": "decimal(16,2)", "Jkmaksu": "decimal(16,2)",
                "Paino": "decimal(16,3)", "Yhteensa": "decimal(16,2)",
                "Materiaalihyotyaste": "decimal(16,2)", "Energiahyotyaste": "decimal(16,2)"}
LEDGER_SCHEMA = "tenant string, Id bigint, TapahtumaId string, " + ", ".join(
    f"{n} {LEDGER_TYPES.get(n, 'string')}" for n in DISPLAY[1:])


def tenant(name, groups, container=None, fmt="csv", encoding="utf-8", enabled=True, extras=None, exclude=None):
    c = container or f"{name}/"
    return (name, enabled, groups, c, c, fmt, encoding, extras, exclude)


def event(key, **values):
    """One event as source-name -> text, with plausible defaults."""
    row = {s: "" for s in SOURCES}
    row.update({"TAPWeightGuid": key, "PRTName": "Yritykset", "TAPAsnro": "0000101", "TAPPvm": "5.1.2025",
                "TAPKlo": "8:05", "TYPTRyhma": "SEK", "TAPMaara": "1", "TAPPaino": "0,250",
                "TAPKierPros": "50", "TAPHyoPros": "40", "TAPJKoodi": "20 03 01", "PARConcern": "100"})
    row.update(values)
    return row


def csv_text(rows, header=SOURCES, leading="-", newline="\n"):
    """A delimited file: header, one throw-away record, then the rows (quoting fields that need it)."""
    def field(v):
        v = "" if v is None else str(v)
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ';"\n\r') else v
    lines = [";".join(header), leading]
    for r in rows:
        lines.append(";".join(field(r.get(h, "")) for h in header))
    return newline.join(lines) + newline


def write_deployment(spark: SparkSession, folder: str, tenants, files, ledger=(), requests=()):
    """files: (path, modification time, content bytes)."""
    spark.createDataFrame(
        [(p, s, n, d, dec, ln, None, None) for p, s, n, d, dec, ln in BASE],
        "position int, source_name string, name string, dtype string, decimals int, length int, "
        "nullable boolean, default_value string").write.parquet(f"{folder}/base_columns.parquet")
    spark.createDataFrame(list(tenants), TENANT_SCHEMA).write.parquet(f"{folder}/tenant_configs.parquet")
    spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in files],
                          "path string, modificationTime timestamp, length bigint, content binary"
                          ).write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame(list(ledger), LEDGER_SCHEMA).write.parquet(f"{folder}/ledger_rows.parquet")
    spark.createDataFrame(list(requests), "request_id bigint, requested_at timestamp, names string"
                          ).write.parquet(f"{folder}/run_requests.parquet")
    return folder


def stored(tenant_name, id_, key, **values):
    row = {n: None for n in DISPLAY[1:]}
    row.update(values)
    for n, t in LEDGER_TYPES.items():
        if row[n] is not None:
            row[n] = decimal.Decimal(str(row[n]))
    return (tenant_name, id_, key, *[row[n] for n in DISPLAY[1:]])


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, 0, 0)
