"""Delivered field-file tables.

A delivered table holds the verbatim text of every line of every field file that
landed, with three bookkeeping columns: ``file_name``, ``line_no`` (1-based data
line) and ``received_at`` (when the file landed, one value per file). A file may
be ingested twice, so a (file_name, line_no) can occur several times; the copies
are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.missing import nullify_missing
from shoal.operators.repeats import groups_with_repeats
from shoal.session import materialize
from shoal.specs import FILE_NAME, LINE_NO, RECEIVED_AT

BOOKKEEPING = (FILE_NAME, LINE_NO, RECEIVED_AT)

#: Files with repeated lines are told apart by their names up to this many, by a join beyond.
MOST_NAMES = 1_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def distinct_lines(delivered: DataFrame, reread: bool = False) -> DataFrame:
    """One row per (file_name, line_no).

    Rows sharing (file_name, line_no) are identical copies, so a plain ``distinct``
    removes them. Only files that hold a line twice need it; the lines of all others
    stay where they are, in their order. With ``reread``, as for a result that is read
    several times, the lines of the former files are written.
    """
    doubled = groups_with_repeats(delivered, [FILE_NAME], LINE_NO)
    names = [r[FILE_NAME] for r in doubled.limit(MOST_NAMES + 1).collect()]
    if not names:
        return delivered
    if len(names) <= MOST_NAMES:
        listed = F.coalesce(F.col(FILE_NAME).isin([n for n in names if n is not None]), F.lit(False))
        once, again = delivered.where(~listed), delivered.where(listed)
    else:
        once, again = (delivered.join(doubled, FILE_NAME, how) for how in ("left_anti", "left_semi"))
    again = materialize(again.distinct(), "repeated-files") if reread else again.distinct()
    return once.unionByName(again).select(*delivered.columns)


def normalized_lines(delivered: DataFrame, columns: list[str], reread: bool = False) -> DataFrame:
    """Distinct lines with the given data columns, missing tokens read as null.

    Columns absent from the delivery become null text. Columns are pruned
    before the distinct, so only the needed fields are shuffled.
    """
    present = set(delivered.columns)
    fields = [
        (nullify_missing(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c) for c in columns
    ]
    return distinct_lines(delivered.select(*BOOKKEEPING, *fields), reread)
