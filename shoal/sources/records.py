"""Records of delimited text, found by many tasks in one file.

A quoted field may hold line breaks, so a line of text alone does not tell whether a record
starts on it. The number of quote marks before it does: it is even outside quoted fields
and odd inside them. Spark reads a large file in blocks. Each block counts its own quote
marks and the records that start in it, once for either case; running totals over the
blocks of a file then settle which case holds and number the records. Only the lines of
records that span several lines are brought together.

All of it is DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import plain_path
from shoal.session import materialize

UTF8 = "UTF-8"
#: Lines that one task numbers when a file's text comes as one value.
BLOCK_LINES = 100_000


def file_lines(spark: SparkSession, path: str, encoding: str = UTF8) -> DataFrame:
    """(``file_name``, ``block``, ``line``, ``text``) for the lines of every file under ``path``.

    ``line`` rises within a block; a carriage return that ends a line stays in its text.
    """
    text = F.col("value")
    if encoding.upper() != UTF8:
        text = F.decode(text.cast("binary"), encoding)
    return spark.read.option("lineSep", "\n").text(path).select(
        plain_path(F.col("_metadata.file_name")).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), text.alias("text"),
    )


def content_lines(files: DataFrame, file: list[str]) -> DataFrame:
    """The lines of files whose text is in the column ``text``, one row each; ``file`` names its key columns."""
    lines = files.select(*file, F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.withColumn("block", F.floor(F.col("line") / BLOCK_LINES))


def numbered_records(lines: DataFrame, file: list[str]) -> DataFrame:
    """(``record_no``, ``record``) for each file, which the columns ``file`` name.

    ``lines`` has those columns, ``block``, ``line`` and ``text``. Records count from 0, the
    header; an empty line outside quotes is no record. A file whose last quoted field is never
    closed has its lines as records, each marked ``unclosed``.
    """
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    block = [*file, "block"]
    in_order = Window.partitionBy(*block).orderBy("line")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    filled = ~F.col("text").isin("", "\r")
    # inside: whether quote marks of the block leave a quoted field open before the line
    counted = lines.withColumn("quotes", quotes % 2).withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    for start, inside in (("if_closed", 0), ("if_open", 1)):
        starts = (filled & (F.col("inside") == inside)).cast("long")
        counted = counted.withColumn(start, F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = materialize(counted, "text-lines")

    # one row for each block of each file
    blocks = counted.groupBy(*block).agg(
        F.sum("quotes").alias("quotes"), F.max("if_closed").alias("if_closed"), F.max("if_open").alias("if_open")
    )
    whole = Window.partitionBy(*file)
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *block, (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"), "if_closed", "if_open",
        (F.sum("quotes").over(whole) % 2 == 1).alias("unclosed"),
    )
    started = F.when(F.col("open") == 0, F.col("if_closed")).otherwise(F.col("if_open"))
    blocks = blocks.select(*block, "open", "unclosed", F.coalesce(F.sum(started).over(earlier), F.lit(0)).alias("first"))

    placed = counted.join(blocks, block).select(
        *block, "line", "text", "unclosed", (F.col("first") + started - 1).alias("record_no"),
        ((F.col("inside") + F.col("open")) % 2 == 1).alias("inside"), (F.col("quotes") == 1).alias("turns"),
    ).where(filled | F.col("inside"))
    alone = F.col("unclosed") | ~(F.col("inside") | F.col("turns"))
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    joined = placed.where(~alone).groupBy(*file, "record_no", "unclosed").agg(
        F.array_join(F.transform(parts, lambda x: x["text"]), "\n").alias("text")
    )
    columns = [*file, "record_no", "unclosed", "text"]
    found = placed.where(alone).select(*columns).unionByName(joined.select(*columns))
    ended = F.when(F.endswith("text", F.lit("\r")), F.substring("text", F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    return found.select(*file, F.col("record_no").cast("int").alias("record_no"), "unclosed", ended.alias("record"))


def split_fields(record: Column, sep: str = ";") -> Column:
    """The fields of a record as an array; quotes around a field are taken off, doubled ones inside it halved."""
    end = re.escape(sep)
    field = f'{end}("(?:[^"]++|"")*+"[^{end}]*+|[^{end}]*+)'
    found = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(field), 1)

    def plain(x: Column) -> Column:
        inner = F.regexp_replace(x, r'(?s)\A"(.*)"', "$1")
        return F.when(x.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.when(record.contains('"'), F.transform(found, plain)).otherwise(F.split(record, end))
