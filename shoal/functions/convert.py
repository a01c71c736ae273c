"""Strict conversion of delivered text fields to declared column types.

Every converter takes a text column that is already null for missing cells and
returns the typed value, or null when the text does not convert. A field is a
*type fault* when its text is present and the converted value is null. All
parsing is built from JVM-side expressions (regular expressions, ``try_cast``,
``try_make_timestamp_ntz``), so it stays inside whole-stage codegen.

Options cover local conventions of some field files: a decimal comma and
day-first dates. Both are off by default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
DOUBLE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DOUBLE_TEXT_COMMA = r"^[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_MOMENT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
DAY_FIRST_MOMENT = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_TRUE = ("1", "true")
BOOLEAN_FALSE = ("0", "false")


@dataclass(frozen=True)
class ConvertOptions:
    """Local conventions accepted on input."""

    decimal_comma: bool = False
    day_first_dates: bool = False


STRICT = ConvertOptions()
LENIENT = ConvertOptions(decimal_comma=True, day_first_dates=True)


def _trimmed(c: Column) -> Column:
    return F.trim(c)


def to_bigint(c: Column) -> Column:
    """Sign and digits, optionally '.' and only zeros, within 64 bits.

    Nearly all numbers are written as Spark writes them; only other texts are matched to the pattern.
    """
    t = _trimmed(c)
    plain = t.try_cast("bigint")
    other = F.when(t.rlike(BIGINT_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))
    return F.when(plain.cast("string") == t, plain).otherwise(other)


def to_double(c: Column, options: ConvertOptions = STRICT) -> Column:
    """Sign, digits, an optional fraction and exponent; a comma mark only as an option."""
    t = _trimmed(c)
    if options.decimal_comma:
        return F.when(t.rlike(DOUBLE_TEXT_COMMA), F.translate(t, ",", ".").try_cast("double"))
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def _moment(t: Column, pattern: str, year: int, month: int, day: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i).try_cast("int")

    second = F.coalesce(F.nullif(F.regexp_extract(t, pattern, 7), F.lit("")).try_cast("int"), F.lit(0))
    hour, minute = part(4), part(5)
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        t.rlike(pattern) & valid_clock,
        F.try_make_timestamp_ntz(part(year), part(month), part(day), hour, minute, second),
    )


def to_timestamp_ntz(c: Column, options: ConvertOptions = STRICT) -> Column:
    """'YYYY-MM-DD HH:MM[:SS]', a valid moment without time zone; day-first as an option."""
    t = _trimmed(c)
    iso = _moment(t, ISO_MOMENT, 1, 2, 3)
    if options.day_first_dates:
        return F.coalesce(iso, _moment(t, DAY_FIRST_MOMENT, 3, 2, 1))
    return iso


def to_date(c: Column) -> Column:
    """'YYYY-MM-DD', a valid calendar date."""
    t = _trimmed(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def to_boolean(c: Column) -> Column:
    """'0', '1', 'true' or 'false' in any letter case."""
    t = F.lower(_trimmed(c))
    return F.when(t.isin(*BOOLEAN_TRUE), F.lit(True)).when(t.isin(*BOOLEAN_FALSE), F.lit(False))


def converter(type_name: str, options: ConvertOptions = STRICT):
    """The converter for a declared type name (BIGINT, DOUBLE, TIMESTAMP_NTZ, DATE, BOOLEAN)."""
    if type_name == "BIGINT":
        return to_bigint
    if type_name == "DOUBLE":
        return lambda c: to_double(c, options)
    if type_name == "TIMESTAMP_NTZ":
        return lambda c: to_timestamp_ntz(c, options)
    if type_name == "DATE":
        return to_date
    if type_name == "BOOLEAN":
        return to_boolean
    raise ValueError(f"no converter for type {type_name}")
