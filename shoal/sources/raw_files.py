"""Whole delivered files as raw bytes, parsed to lines of the declared table each is meant for.

Records follow the usual rules of ';'-separated text: a quoted field may hold ';', doubled
quotes and line breaks; an empty line is no record. A file's lines are spread over tasks
before they are parsed (see ``sources.records``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import materialize
from shoal.sources.records import content_lines, numbered_records, split_fields
from shoal.specs import DATASETS

#: Why a file is refused before its lines are judged.
UNDECLARED, ENCODING, HEADER, FIELDS, QUOTES = "undeclared_table", "encoding", "header", "too_many_fields", "open_quote"
_FILE = ["dataset", "target", "file_name"]


def raw_files(spark: SparkSession, path: str, dataset: str, target: str) -> DataFrame:
    """The files under ``path``, all meant for one table; a file's landing time is its modification time."""
    return spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"([^/]+)\z", 1).alias("file_name"),
        F.lit(dataset).alias("dataset"), F.lit(target).alias("target"),
        F.col("modificationTime").alias("received_at"), "content",
    )


def _declared_tables(spark: SparkSession) -> DataFrame:
    """(``dataset``, ``target``, ``declared``, ``utf8``): the columns of every declared table."""
    tables = [(d.name, t.name, t.column_names, d.encoding == "utf-8") for d in DATASETS.values() for t in d.tables]
    return spark.createDataFrame(tables, "dataset string, target string, declared array<string>, utf8 boolean")


def parse_files(files: DataFrame) -> DataFrame:
    """Lines of raw files (``file_name``, ``dataset``, ``target``, ``received_at``, ``content``).

    Header names bind to the table's columns in any order and letter case; columns that
    the header lacks, or that are cut off a line, are null. Returns ``dataset``, ``target``,
    ``file_name``, ``received_at``, ``refused``, ``line_no`` (from 1) and ``fields`` (every
    declared column to its text). A refused file has one row, with its reason and no line.
    """
    declared = _declared_tables(files.sparkSession)
    known = files.join(F.broadcast(declared), ["dataset", "target"], "left")
    # contents may be large: they are read once for their lines, and once for faults of the whole file
    unreadable = F.when(F.col("declared").isNull(), F.lit(UNDECLARED)).when(
        F.col("utf8") & ~F.is_valid_utf8(F.col("content").cast("string")), F.lit(ENCODING)
    )
    text = F.when(F.col("utf8"), F.col("content").cast("string")).otherwise(F.decode("content", "ISO-8859-1"))
    texts = known.where(unreadable.isNull()).select(*_FILE, text.alias("text"))
    records = numbered_records(content_lines(texts, _FILE), _FILE)
    records = materialize(records.select(*_FILE, "record_no", "unclosed", split_fields(F.col("record")).alias("values")), "file-records")

    # one row for each file
    lower = F.transform("values", lambda x: F.lower(x))
    heads = records.groupBy(*_FILE).agg(
        F.max(F.when(F.col("record_no") == 0, lower)).alias("header"), F.max("unclosed").alias("unclosed"),
        F.max(F.size("values")).alias("widest"),
    )
    about = known.select(*_FILE, "received_at", "declared", unreadable.alias("unreadable")).join(heads, _FILE, "left")
    names = F.transform("declared", lambda c: F.lower(c))
    bound = F.size(F.array_distinct("header")) == F.size("header")
    bound &= F.size(F.array_except("header", names)) == 0
    faults: list[tuple[Column, str]] = [
        (F.col("header").isNull() | ~bound, HEADER), (F.col("unclosed"), QUOTES), (F.col("widest") > F.size("header"), FIELDS)
    ]
    refused = F.coalesce("unreadable", reduce(lambda found, f: found.when(*f), faults[1:], F.when(*faults[0])))
    about = materialize(about.withColumn("refused", refused), "file-heads")

    def value(column: Column) -> Column:
        return F.get("values", F.array_position("header", F.lower(column)).cast("int") - 1)

    fields = F.map_from_arrays("declared", F.transform("declared", value))
    lines = records.where("record_no > 0").join(about.where("refused is null"), _FILE)
    return lines.select(*_FILE, "received_at", "refused", F.col("record_no").alias("line_no"), fields.alias("fields")).unionByName(
        about.where("refused is not null").select(*_FILE, "received_at", "refused"), allowMissingColumns=True
    )
