"""Parse delimited event files held as binary content into records, JVM-side.

A landing object's bytes are decoded as ISO-8859-1 (one character per byte,
so any byte sequence decodes and a UTF-8 byte-order mark stays visible in the
first header name). Records are cut with one regular expression that honours
double-quoted fields (which may hold ';', quotes doubled as '""' and line
breaks), and fields with a second one. Both patterns use possessive
quantifiers so matching is linear and never recurses per character.

Each file is one row of the listing, so a file is parsed by one task. A stored
listing may hold thousands of files in one block, which one task reads, so
files are dealt over all tasks before they are parsed. All later work runs on
the exploded records, spread by Spark over all tasks.
Expressions are written as SQL text so that a projection reaches the JVM in
one call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.text import sql_string

SOURCE_CHARSET = "ISO-8859-1"
# File lists up to this many bytes are broadcast into the content scan.
BROADCAST_BYTES = 32 << 20
DELIMITER = ";"

# A quote opens a quoted part at the start of a field only, up to the next single quote or the end.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_FIELD = rf'(?:{_QUOTED})?+(?:[^;\r\n]++|\r(?!\n))*+'
# One record: fields up to LF, CR LF or the end of the text; a bare CR belongs to its field.
RECORD_PATTERN = rf'({_FIELD}(?:;{_FIELD})*+)(?:\r?\n|\z)'
# One field after a leading ';': an optional quoted part, then the rest up to ';'.
FIELD_PATTERN = rf';((?:{_QUOTED})?+[^;]*+)'
# The inside of a field's quoted part, and what follows its closing quote.
_INNER = r'(?s)^"([^"]*+(?:""[^"]*+)*+)'
_AFTER = r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$'


def all_records_sql(text: str) -> str:
    """The header and all records as written; lines of only blanks and tabs are none."""
    found = f"regexp_extract_all({text}, {sql_string(RECORD_PATTERN)}, 1)"
    return f"filter({found}, r -> btrim(r, ' \t') != '')"


def split_records(text: Column) -> Column:
    """All lines of a written export, quoted line breaks kept in theirs; a final empty line (after the last line break) is none."""
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.when(F.size(found) > 1, F.slice(found, 1, F.size(found) - 1)).otherwise(
        F.array().cast("array<string>"))


def unquote_sql(x: str) -> str:
    """A field's text: a leading quoted part without its quotes, then what follows it as written."""
    inner = f"regexp_extract({x}, {sql_string(_INNER)}, 1)"
    after = f"regexp_extract({x}, {sql_string(_AFTER)}, 1)"
    return f"(CASE WHEN startswith({x}, '\"') THEN concat(replace({inner}, '\"\"', '\"'), {after}) ELSE {x} END)"


def raw_fields_sql(record: str) -> str:
    """Fields of one record as written, quotes kept; a quoted ';' or line break stays in its field."""
    quoted = f"regexp_extract_all(concat(';', {record}), {sql_string(FIELD_PATTERN)}, 1)"
    return f"(CASE WHEN contains({record}, '\"') THEN {quoted} ELSE split({record}, ';') END)"


def fields_sql(record: str) -> str:
    """Fields of one record with surrounding quotes removed and doubled quotes undone."""
    return f"transform({raw_fields_sql(record)}, f -> {unquote_sql('f')})"


def header_first_index_sql(header: str) -> str:
    """(name h, 1-based position i) of header names holding the first copy of their name."""
    return (f"filter(transform({header}, (x, i) -> named_struct('h', x, 'i', i + 1)), "
            f"s -> array_position({header}, s.h) = s.i)")


def parse_files(files: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Attach header and raw record texts to each listed file.

    ``files`` needs ``path`` (plus any per-file columns to carry). Returns those
    columns plus ``header`` (array of names), ``rows`` (raw record texts after the
    header, the throw-away first record included) and ``n_records``.
    """
    content = landing_files.select("path", "content")
    # Broadcasting the list of files keeps the bytes of all others from being shuffled. Its size is measured first.
    size = files.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    joined = content.join(F.broadcast(files) if size <= BROADCAST_BYTES else files, "path")
    # Dealt by a hash of the path: by the path itself, all records of a file would stay in its task from then on.
    joined = joined.repartition(F.xxhash64("path"))
    keep = [c for c in files.columns if c != "path"]
    recs = joined.selectExpr(
        "path", *[f"`{c}`" for c in keep],
        f"{all_records_sql(f'decode(content, {sql_string(SOURCE_CHARSET)})')} AS _found")
    return recs.selectExpr(
        "path", *[f"`{c}`" for c in keep],
        f"CASE WHEN size(_found) >= 1 THEN {fields_sql('_found[0]')} ELSE CAST(array() AS array<string>) END"
        " AS header",
        "CASE WHEN size(_found) >= 2 THEN slice(_found, 2, size(_found) - 1) "
        "ELSE CAST(array() AS array<string>) END AS rows",
        "CAST(greatest(size(_found) - 1, 0) AS BIGINT) AS n_records",
    )


def explode_records(parsed: DataFrame, keep_empty_files: bool = False, keep_text: bool = False) -> DataFrame:
    """One row per record: per-file columns plus record, n_fields, expected and raw fields (array).

    Fields keep their quotes; ``unquote_sql`` takes them off. With
    ``keep_empty_files`` a file without records yields one row with a null
    record, so per-file aggregates still see it.
    """
    cols = [c for c in parsed.columns if c != "rows"]
    # For a plain posexplode Spark first leaves out files without rows, and would parse each file once more for that.
    out = parsed.selectExpr(*[f"`{c}`" for c in cols], "size(header) AS expected", "posexplode_outer(rows) AS (_pos, _text)")
    if not keep_empty_files:
        out = out.where("_pos IS NOT NULL")
    out = out.selectExpr(
        *[f"`{c}`" for c in cols], "expected",
        "CAST(_pos + 1 AS INT) AS record",
        f"CASE WHEN _pos IS NOT NULL THEN {raw_fields_sql('_text')} END AS fields",
        *(["_text AS text"] if keep_text else []),
    )
    return out.selectExpr("*", "CASE WHEN record IS NOT NULL THEN size(fields) END AS n_fields")


def fields_map_sql(header: str, fields: str) -> str:
    """Header name -> field text; names beyond a short record map to null; first copy wins."""
    first = header_first_index_sql(header)
    return (f"map_from_arrays(transform({first}, s -> s.h), "
            f"transform({first}, s -> {unquote_sql(f'try_element_at({fields}, s.i)')}))")


def read_delimited(files: DataFrame, landing_files: DataFrame) -> DataFrame:
    """path, record, n_fields, fields (map) for every record of every listed file."""
    recs = explode_records(parse_files(files.select("path"), landing_files))
    return recs.selectExpr("path", "record", "n_fields", f"{fields_map_sql('header', 'fields')} AS fields")
