"""Delimited field files: ';'-separated text with a header line.

Herring files are Latin-1, salmon files UTF-8. Files bind to columns by their
own header, not by position, since field files list columns in any order.
A large file is read by many tasks, though quoted fields may hold line breaks (see
``sources.records``). Every data row keeps its file name and 1-based record number.

A UTF-8 scan first checks the raw bytes of every file and fails on any invalid
sequence, instead of reading replacement characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.reshape import WideMatrix
from shoal.sources.records import UTF8, file_lines, numbered_records, split_fields

LATIN1 = "ISO-8859-1"


class InvalidEncodingError(ValueError):
    """A file holds bytes that are not valid in its declared encoding."""


def check_utf8(spark: SparkSession, path: str) -> None:
    """Raise ``InvalidEncodingError`` naming a file with an invalid UTF-8 byte sequence."""
    bad = (
        spark.read.text(path)
        .where(~F.is_valid_utf8("value"))
        .select(F.input_file_name().alias("file"))
        .limit(1)
        .collect()
    )
    if bad:
        raise InvalidEncodingError(f"invalid UTF-8 in {bad[0]['file']}")


def scan_delimited(
    spark: SparkSession, path: str, columns: list[str], encoding: str = UTF8, sep: str = ";"
) -> DataFrame:
    """Read every headed file under ``path``: file_name, line_no and ``columns`` as text.

    An empty field reads as null; a header column that is not requested is ignored
    and a requested column absent from a file's header is null.
    """
    rows = _records(spark, path, encoding, sep)
    headers = rows.where("record_no = 0").select("file_name", F.col("fields").alias("header"))
    data = rows.where("record_no > 0").join(headers, "file_name")
    return data.select(
        "file_name", F.col("record_no").alias("line_no"),
        *[F.nullif(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1), F.lit("")).alias(c) for c in columns],
    )


def scan_wide_matrix(spark: SparkSession, path: str, sep: str = ";", encoding: str = UTF8) -> WideMatrix:
    """Read a headed sample-by-marker lab matrix of any width, each line's cells as one array.

    Column names are the header's, also where two differ only in letter case. Cells stay
    verbatim text ('NA' included); only an empty field reads as null. Files under ``path``
    share one header.
    """
    rows = _records(spark, path, encoding, sep)
    header = rows.where("record_no = 0").select("fields").first()
    cells = F.transform("fields", lambda x: F.nullif(x, F.lit("")))
    return WideMatrix(header["fields"] if header else [], rows.where("record_no > 0").select(cells.alias("cells")))


def _records(spark: SparkSession, path: str, encoding: str, sep: str) -> DataFrame:
    """(``file_name``, ``record_no``, ``fields``); reading a file whose last quoted field is not closed fails."""
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        check_utf8(spark, path)
        encoding = UTF8
    found = numbered_records(file_lines(spark, path, encoding), ["file_name"])
    closed = F.when(F.col("unclosed"), F.raise_error(F.concat(F.lit("a quoted field is not closed in "), "file_name")))
    return found.select("file_name", "record_no", split_fields(F.coalesce(closed.cast("string"), "record"), sep).alias("fields"))
