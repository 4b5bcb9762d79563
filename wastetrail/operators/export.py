"""Render clean rows for delivery: CSV lines and compact JSON objects.

Each file has its own output layout: its kept display columns in the tenant's
spec order minus the tenant's excluded names. The layout is computed once per
file (a small table joined back by path); rows then render every display
column to text in a fixed order and pick their file's columns with an index
array, so no per-row search over the spec happens.

Number text follows the tenant's spec: an int-declared column prints as a
whole number; in CSV other numbers print as the shortest exact decimal with at
least one fraction digit (2.5, 74.0); in JSON a column with declared decimals
prints exactly that many fraction digits (2.500).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wastetrail.operators.batch import DisplayColumn

LINE_BUCKET = 4096
NEEDS_QUOTES = '[;"\r\n]'
# Characters windows-1252 can encode beyond Latin-1's printable range, in code-page order 0x80-0x9F.
WINDOWS_1252_EXTRA = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
# The same bytes read as Latin-1; the code page leaves five of them unused.
WINDOWS_1252_BYTES = "".join(chr(b) for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))
# Characters that an encoding has no byte for.
UNENCODABLE = {"iso-8859-1": r"[^\x00-\xFF]",
               # Most characters are ASCII and need no look at the long class.
               "windows-1252": rf"(?=[^\x00-\x7F])[^\x00-\x7F\xA0-\xFF{WINDOWS_1252_EXTRA}]"}


def file_layouts(status: DataFrame, tenants: DataFrame, columns: list[DisplayColumn]) -> DataFrame:
    """path, tenant, names (output order), perm (1-based display indices), is_int, decimals arrays."""
    names = [dc.name for dc in columns]
    index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    kept = F.col("kept_spec")
    out_names = F.array_except(F.array_distinct(F.transform(kept, lambda s: s["name"])),
                               F.col("exclude_columns"))

    def entry(name: str) -> Column:
        return F.try_element_at(F.filter(kept, lambda s: s["name"] == name), F.lit(1))

    is_int = F.array(*[F.coalesce(entry(n)["dtype"].startswith("int"), F.lit(False)) for n in names])
    decimals = F.array(*[entry(n)["decimals"] for n in names])
    return status.join(F.broadcast(tenants.select(F.col("name").alias("tenant"), "exclude_columns",
                                                  "file_encoding", "format_kind", "destination_container")),
                       "tenant").select(
        "path", "tenant", "file_encoding", "format_kind", "destination_container",
        out_names.alias("names"), F.transform(out_names, lambda n: index[n]).alias("perm"),
        is_int.alias("is_int"), decimals.alias("decimals"))


def _plain_number(value: Column) -> Column:
    """The shortest text that reads back as the same number, without an exponent: 2.5, 74.0.

    Numbers that 38 digits with 18 of them after the point cannot hold keep their exponent.
    """
    text = value.cast("double").cast("string")
    exact = text.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(exact.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", ".0")
    whole = F.concat(text.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    return (F.when(exact.cast("double") == value.cast("double"), plain)
            .when(F.abs(value.cast("double")) >= 1e18, F.coalesce(whole, text)).otherwise(text))


def _plain_decimal(value: Column, scale: int) -> Column:
    """``_plain_number`` of a decimal: its own digits, as long as a double tells all of them apart."""
    digits = F.rtrim(value.cast("string"), F.lit("0"))
    short = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    return F.when(F.abs(value) < 10 ** (15 - scale), short).otherwise(_plain_number(value))


def _number_text(value: Column, is_int: Column, decimals: Column, json: bool, out_type: str = "double") -> Column:
    whole = value.try_cast("decimal(38,0)").cast("string")
    scale = re.fullmatch(r"decimal\(\d+,([1-6])\)", out_type)
    plain = _plain_decimal(value, int(scale[1])) if scale else _plain_number(value)
    if not json:
        return F.when(is_int, whole).otherwise(plain)
    # Values are rounded to their declared decimals already, so only zeros are missing.
    filled = F.when(decimals == 0, F.substring_index(plain, ".", 1)).otherwise(F.concat(
        F.substring_index(plain, ".", 1), F.lit("."), F.rpad(F.substring_index(plain, ".", -1), decimals, F.lit("0"))))
    return (F.when(is_int, whole).when(decimals.isNotNull() & ~plain.contains("E"), filled).otherwise(plain))


def _json_text(text: Column) -> Column:
    """A JSON string literal."""
    escaped = F.to_json(F.array(text))
    return F.when(text.rlike(r'["\\\x00-\x1F]'), escaped.substr(F.lit(2), F.length(escaped) - 2)).otherwise(
        F.concat(F.lit('"'), text, F.lit('"')))


def rendered_values(rows: DataFrame, columns: list[DisplayColumn], json: bool) -> list[Column]:
    """Every display column rendered as text (a JSON literal when ``json``), null for null."""
    out = []
    for i, dc in enumerate(columns):
        v = F.col(dc.name)
        is_int = F.element_at("is_int", i + 1)
        decimals = F.element_at("decimals", i + 1)
        if dc.kind == "date":
            text = F.date_format(v, "yyyy-MM-dd")
            out.append(_json_text(text) if json else text)
        elif dc.out_type == "string":
            out.append(_json_text(v) if json else v)
        else:
            out.append(F.when(v.isNotNull(), _number_text(v, is_int, decimals, json, dc.out_type)))
    return out


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often the expression in ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def csv_field(text: Column) -> Column:
    """Quote a field holding ';', '"' or a line break, doubling inner quotes; null is empty."""
    needs = text.rlike(NEEDS_QUOTES)
    return F.coalesce(F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"')))
                      .otherwise(text), F.lit(""))


def encodable(text: Column, encoding: Column) -> Column:
    """The text as it reads back after encoding: unmappable characters become '?'."""
    out = text
    for name, pattern in UNENCODABLE.items():
        out = F.when(F.lower(encoding) == name, F.regexp_replace(text, pattern, "?")).otherwise(out)
    return out


def lost_characters(text: Column, encoding: Column) -> Column:
    """Array of the characters that encoding turns into '?', repeats included."""
    out = F.array().cast("array<string>")
    for name, pattern in UNENCODABLE.items():
        out = F.when(F.lower(encoding) == name, F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(out)
    return out


def encoded(text: Column, encoding: Column) -> Column:
    """The text's bytes in an encoding of ``UNENCODABLE``, UTF-8 for all others; what has none becomes '?'."""
    kind, held = F.lower(encoding), encodable(text, encoding)
    return (F.when(kind == "iso-8859-1", F.encode(held, "ISO-8859-1"))
            .when(kind == "windows-1252", F.encode(
                F.translate(held, WINDOWS_1252_EXTRA, WINDOWS_1252_BYTES), "ISO-8859-1"))
            .otherwise(F.encode(text, "UTF-8")))


def decoded(content: Column, encoding: Column) -> Column:
    """The text of bytes that ``encoded`` made."""
    kind, latin = F.lower(encoding), F.decode(content, "ISO-8859-1")
    return (F.when(kind == "iso-8859-1", latin)
            .when(kind == "windows-1252", F.translate(latin, WINDOWS_1252_BYTES, WINDOWS_1252_EXTRA))
            .otherwise(F.decode(content, "UTF-8")))


def line_numbers(rows: DataFrame, group: str, order: str, bucket_size: int = LINE_BUCKET) -> DataFrame:
    """Dense 1-based numbers within ``group`` in ``order``, computed per range bucket of ``order``.

    Bucket counts are tiny; their running sums give each bucket's offset, so a
    large group is numbered by many tasks instead of one window over it.
    """
    b = rows.withColumn("_bucket", F.floor(F.col(order) / bucket_size))
    sizes = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = b.join(offsets, [group, "_bucket"]).withColumn(
        "line_no", (F.col("_base") + F.row_number().over(
            Window.partitionBy(group, "_bucket").orderBy(order))).cast("int"))
    return numbered.drop("_bucket", "_base")


def csv_rows(rows: DataFrame, layouts: DataFrame, columns: list[DisplayColumn]) -> DataFrame:
    """tenant, path, record, file_encoding, line: the header as record 0, then one line per row."""
    joined = rows.join(layouts, ["path", "tenant"])
    values = joined.select("tenant", "path", "record", "file_encoding", "perm",
                           F.array(*rendered_values(joined, columns, json=False)).alias("_values"))
    # Few rows hold a field to quote, so fields are looked at one by one in those only.
    quoted = F.array_join(F.transform("perm", lambda i: csv_field(F.element_at("_values", i))), ";")
    plain = F.array_join(F.transform("perm", lambda i: F.element_at("_values", i)), ";", "")
    data = values.select("tenant", "path", "record", "file_encoding", F.when(
        F.array_join("_values", " ").rlike(NEEDS_QUOTES), quoted).otherwise(plain).alias("line"))
    header = layouts.select("tenant", "path", F.lit(0).alias("record"), "file_encoding",
                            F.array_join(F.transform("names", csv_field), ";").alias("line"))
    return data.unionByName(header)


def csv_lines(rows: DataFrame, layouts: DataFrame, columns: list[DisplayColumn]) -> DataFrame:
    """tenant, path, line_no, line: the header as line 0, then one line per row in record order, as they read back."""
    lines = line_numbers(csv_rows(rows, layouts, columns), "path", "record")
    return lines.select("tenant", "path", (F.col("line_no") - 1).alias("line_no"),
                        encodable(F.col("line"), F.col("file_encoding")).alias("line"))


def json_objects(rows: DataFrame, layouts: DataFrame, columns: list[DisplayColumn]) -> DataFrame:
    """tenant, path, record, object: compact JSON objects in the file's column order."""
    joined = rows.join(layouts, ["path", "tenant"])
    values = rendered_values(joined, columns, json=True)
    pairs = F.array(*[F.concat(F.lit(f"{_json_string(dc.name)}:"), F.coalesce(v, F.lit("null")))
                      for dc, v in zip(columns, values)])
    members = joined.select("tenant", "path", "record", "perm", pairs.alias("_pairs"))
    # Most files keep the first columns in their order.
    first = F.col("perm") == F.sequence(F.lit(1), F.size("perm"))
    kept = F.when(first, F.slice("_pairs", 1, F.size("perm"))).otherwise(
        F.transform("perm", lambda i: F.element_at("_pairs", i)))
    return members.select("tenant", "path", "record", F.concat(
        F.lit("{"), F.array_join(kept, ","), F.lit("}")).alias("object"))


def _json_string(s: str) -> str:
    import json
    return json.dumps(s, ensure_ascii=False)
