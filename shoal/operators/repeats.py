"""Rows that share a number or a key with another row, found with one bit for each row.

Most delivered lines come once and hold keys of their own. To find the few others, rows are
not sent to their partners: 64 neighbouring numbers of a group are the bits of one word, and
a word with fewer bits than rows holds a number twice. Words are combined in each task first,
so a small part of the rows' size is shuffled. Only groups with a repeat are looked at closely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.session import materialize


def groups_with_repeats(rows: DataFrame, group: list[str], number: str) -> DataFrame:
    """The values of ``group`` with two rows of equal ``number``, or one without a number; written."""
    numbered = rows.select(*group, F.col(number).alias("_number"))
    words = numbered.groupBy(*group, F.shiftright("_number", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_number & 63 as int)))").alias("_bits"), F.count("*").alias("_rows")
    )
    doubled = words.where(F.coalesce(F.bit_count("_bits"), F.lit(0)) < F.col("_rows"))
    return materialize(doubled.select(*group).distinct(), "groups-with-repeats")


def with_crowded_keys(rows: DataFrame, first: list[str], second: str) -> DataFrame:
    """The rows whose ``first`` columns have some value of ``second`` on two or more rows.

    All rows of such a group are kept, so every repeated key is among them. Neither part
    may be null. ``rows`` is read several times, so it should be a written table.
    """
    values = materialize(rows.select(second).distinct().withColumn("_nth", F.monotonically_increasing_id()), "key-parts")
    return rows.join(groups_with_repeats(rows.join(values, second), first, "_nth"), first, "left_semi")
