"""Scalar parsing of delimited-file text into typed values.

Each rule is written once as Spark SQL text over an input expression, so a
projection over many columns is sent to the JVM as one statement instead of
thousands of small API calls; ``col`` wraps a rule into a ``Column`` over a
named column. Everything runs as built-in, codegen-friendly expressions.

Failures never raise: a value that cannot be parsed comes back null and the
caller flags "input present, output null" as a validation finding. This keeps
one bad file from aborting a job that processes every tenant at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that count as a missing value, as a pandas CSV reader treats them by default.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Decimal number after ',' -> '.': optional sign, digits with optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Day-first date layouts, tried in this order: d.M.yyyy with an optional H:mm[:ss]
# after one blank, d/M/yyyy, d-M-yyyy, then ISO yyyy-M-d (leading zeros optional).
DAY_FIRST_PATTERN = (r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: \d{1,2}:\d{2}(?::\d{2})?)?\z"
                     r"|^(\d{1,2})/(\d{1,2})/(\d{4})\z|^(\d{1,2})-(\d{1,2})-(\d{4})\z")
ISO_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# A time with two digits each for hour and minute already.
FULL_TIME_PATTERN = r"^\d{2}:\d{2}(:.*)?\z"
BLANKS = " \t\n\x0b\f\r"


def sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


TOKENS_SQL = "(" + ", ".join(sql_string(t) for t in NULL_TOKENS) + ")"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(rule: Callable[[str], str], name: str) -> Column:
    """Apply a SQL rule to a named column."""
    return F.expr(rule(ident(name)))


# ---- rules over SQL expressions -------------------------------------------------------------
def is_null_token_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {TOKENS_SQL})"


def nullify_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN {TOKENS_SQL} THEN NULL ELSE {x} END)"


def strip_blanks_sql(x: str) -> str:
    return f"btrim({x}, {sql_string(BLANKS)})"


def number_text_sql(x: str) -> str:
    """Decimal-comma text with ',' -> '.' and surrounding blanks removed."""
    return strip_blanks_sql(f"translate({x}, ',', '.')")


def parse_number_sql(x: str, number_text: str | None = None) -> str:
    """Decimal-comma text as a double; null for null tokens and for non-numbers."""
    n = number_text or number_text_sql(x)
    return (f"(CASE WHEN NOT {is_null_token_sql(x)} AND {n} RLIKE {sql_string(NUMBER_PATTERN)} "
            f"THEN try_cast({n} AS DOUBLE) END)")


def number_failed_sql(x: str) -> str:
    return f"(NOT {is_null_token_sql(x)} AND {parse_number_sql(x)} IS NULL)"


def parse_whole_sql(x: str, number_text: str | None = None) -> str:
    """Text of optional sign and digits (blanks around allowed) as a long."""
    n = number_text or number_text_sql(x)
    return (f"(CASE WHEN NOT {is_null_token_sql(x)} AND {n} RLIKE {sql_string(INTEGER_PATTERN)} "
            f"THEN try_cast({n} AS BIGINT) END)")


def parse_integer_sql(x: str) -> str:
    """Integer text as a long; decimal text truncated toward zero; else null."""
    number = parse_number_sql(x)
    return (f"coalesce({parse_whole_sql(x, strip_blanks_sql(x))}, "
            f"(CASE WHEN abs({number}) < 9.2e18 THEN CAST({number} AS BIGINT) END))")


def round_half_even_sql(value: str, decimals: str) -> str:
    """value * 10^d rounded to the nearest integer, ties to even, then / 10^d, in doubles."""
    return f"(rint({value} * pow(10.0, {decimals})) / pow(10.0, {decimals}))"


def parse_group_number_sql(x: str) -> str:
    """A corporate group number: optional sign and digits with blanks around, else null."""
    return parse_whole_sql(x, strip_blanks_sql(x))


def parse_date_sql(x: str) -> str:
    """First day-first layout that fits the whole text and names a real calendar day."""
    day_first = f"regexp_replace({x}, {sql_string(DAY_FIRST_PATTERN)}, '$3$6$9-$2$5$8-$1$4$7')"
    return (f"(CASE WHEN NOT {is_null_token_sql(x)} THEN coalesce("
            f"CASE WHEN {x} RLIKE {sql_string(DAY_FIRST_PATTERN)} THEN try_cast({day_first} AS DATE) END, "
            f"CASE WHEN {x} RLIKE {sql_string(ISO_DATE_PATTERN)} THEN try_cast({x} AS DATE) END) END)")


def date_failed_sql(x: str) -> str:
    return f"(NOT {is_null_token_sql(x)} AND {parse_date_sql(x)} IS NULL)"


def is_null_time_sql(x: str) -> str:
    return f"({is_null_token_sql(x)} OR lower({x}) = 'nan')"


def parse_time_sql(x: str) -> str:
    """'8:5' -> '08:05', '16:30:59' -> '16:30'; no range check; null without ':' or integers."""
    hour = strip_blanks_sql(f"try_element_at(split({x}, ':'), 1)")
    minute = strip_blanks_sql(f"try_element_at(split({x}, ':'), 2)")
    pat = sql_string(INTEGER_PATTERN)
    return (f"(CASE WHEN {x} RLIKE {sql_string(FULL_TIME_PATTERN)} THEN left({x}, 5) "
            f"WHEN NOT {is_null_time_sql(x)} AND instr({x}, ':') > 0 AND {hour} RLIKE {pat} "
            f"AND {minute} RLIKE {pat} AND try_cast({hour} AS INT) IS NOT NULL "
            f"AND try_cast({minute} AS INT) IS NOT NULL "
            f"THEN format_string('%02d:%02d', try_cast({hour} AS INT), try_cast({minute} AS INT)) END)")


def time_failed_sql(x: str) -> str:
    return f"(NOT {is_null_time_sql(x)} AND {parse_time_sql(x)} IS NULL)"


# ---- Column forms over named columns --------------------------------------------------------
def is_null_token(name: str) -> Column:
    return col(is_null_token_sql, name)


def nullify(name: str) -> Column:
    return col(nullify_sql, name)


def parse_decimal_comma(name: str) -> Column:
    return col(parse_number_sql, name)


def decimal_comma_failed(name: str) -> Column:
    return col(number_failed_sql, name)


def parse_integer(name: str) -> Column:
    return col(parse_integer_sql, name)


def round_half_even(value: str, decimals: str) -> Column:
    return F.expr(round_half_even_sql(ident(value), ident(decimals)))


def parse_group_number(name: str) -> Column:
    return col(parse_group_number_sql, name)


def parse_day_first_date(name: str) -> Column:
    return col(parse_date_sql, name)


def date_failed(name: str) -> Column:
    return col(date_failed_sql, name)


def parse_clock_time(name: str) -> Column:
    return col(parse_time_sql, name)


def time_failed(name: str) -> Column:
    return col(time_failed_sql, name)
