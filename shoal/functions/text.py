"""Text rendering of delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a field into double quotes in a ';'-separated file.
SPECIAL = r'[;"\r\n]'


def quote_field(c: Column) -> Column:
    """The field as written: enclosed in double quotes, inner quotes doubled, when it
    holds ';', a double quote, a carriage return or a newline; otherwise as it is."""
    return F.when(c.rlike(SPECIAL), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def always_quote(c: Column) -> Column:
    """The field in double quotes with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def plain_path(address: Column) -> Column:
    """A file's path or name as Spark's file metadata gives it, without percent-encoding."""
    return F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
