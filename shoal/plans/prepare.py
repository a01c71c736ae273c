"""Preparation of lab matrices and raw call lines.

* ``prepare_long_calls`` turns a wide sample-by-marker lab matrix into the long
  call rows the herring Genotypes load expects: metadata columns discarded,
  every cell kept verbatim (nulls and 'NA' included), n rows x m markers.
* ``long_order`` gives each long row its line position in the written file:
  marker by marker in source column order, then sample id, then call.
* ``normalize_missing_calls`` and ``concat_cell_calls`` read raw delivered
  call lines before any key validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.missing import nullify_missing, nullify_missing_sql
from shoal.operators.ranking import with_positions
from shoal.operators.reshape import WideMatrix, collapse_values, unpivot_cells, unpivot_wide
from shoal.session import materialize
from shoal.sources.delivered import distinct_lines
from shoal.sources.sinks import write_long_csv

WIDE_ID = "ind"
WIDE_METADATA = ["area", "oName", "pop"]
LONG_COLUMNS = ["Sample_id", "Marker_id", "Gt"]


def long_rows(wide: DataFrame | WideMatrix) -> DataFrame:
    """Long rows with the marker column's position: Sample_id, marker_pos, Marker_id, Gt."""
    return unpivot_wide(wide, WIDE_ID, WIDE_METADATA, "Marker_id", "Gt").withColumnRenamed(WIDE_ID, "Sample_id")


def prepare_long_calls(wide: DataFrame | WideMatrix) -> DataFrame:
    """Sample_id, Marker_id, Gt: one row per matrix row and marker column."""
    return long_rows(wide).select(*LONG_COLUMNS)


def long_order(wide: DataFrame | WideMatrix) -> DataFrame:
    """Long rows with marker_pos and line_pos (marker position, then Sample_id, then Gt, nulls first).

    Every marker has the same samples, so a line's position follows from those of its marker
    and its sample: only the samples are sorted, not the cells. The calls of a sample that
    the matrix holds several times are ordered among themselves.
    """
    markers, rows = WideMatrix.of(wide).with_id(WIDE_ID, WIDE_METADATA)
    rows = rows.withColumnRenamed(WIDE_ID, "Sample_id")
    ranked = with_positions(rows.select("Sample_id"), [F.col("Sample_id").asc_nulls_first()])
    places = materialize(
        ranked.groupBy(F.col("Sample_id").alias("_id")).agg(F.min("position").alias("_first"), F.count("*").alias("_copies")),
        "sample-places",
    )
    samples = places.agg(F.sum("_copies")).first()[0] or 0
    placed = rows.join(places, F.col("Sample_id").eqNullSafe(F.col("_id"))).drop("_id")
    single, repeated = (unpivot_cells(placed.where(c), markers, "Marker_id", "Gt") for c in ("_copies = 1", "_copies > 1"))
    among = Window.partitionBy("marker_pos", "Sample_id").orderBy(F.col("Gt").asc_nulls_first())
    cells = single.withColumn("_nth", F.lit(1)).unionByName(repeated.withColumn("_nth", F.row_number().over(among)))
    line = (F.col("marker_pos") - 1).cast("long") * samples + F.col("_first") + F.col("_nth") - 1
    return cells.select(*LONG_COLUMNS, F.col("marker_pos").cast("int"), line.alias("line_pos"))


def write_long_calls(wide: DataFrame | WideMatrix, target: str) -> str:
    """Write the long file: header Sample_id;Marker_id;Gt, quoted text, NA for missing, in line order."""
    ordered = long_order(wide).select("line_pos", *LONG_COLUMNS)
    return write_long_csv(ordered, "line_pos", target)


def read_long_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read a long call file back as text: quotes removed, NA kept as the text 'NA'."""
    return (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "\0")  # no field equals it: empty text stays empty text
        .option("multiLine", True)
        .schema("Sample_id STRING, Marker_id STRING, Gt STRING")
        .csv(path)
    )


def normalize_missing_calls(calls: DataFrame) -> DataFrame:
    """file_name, line_no, Sample_id, Marker_id, Gt with missing tokens read as null."""
    return distinct_lines(calls.select("file_name", "line_no", *[nullify_missing(c).alias(c) for c in LONG_COLUMNS]))


def concat_cell_calls(calls: DataFrame) -> DataFrame:
    """Sample_id, Marker_id, Gt, n_lines, n_values: raw calls collapsed per sample and marker."""
    rows = normalize_missing_calls(calls).dropna(subset=["Sample_id", "Marker_id"])
    return collapse_values(rows, ["Sample_id", "Marker_id"], "Gt")


# Reference SQL over the delivered tables, registered as views under their names.
NORMALIZE_MISSING_CALLS_SQL = f"""
SELECT file_name, line_no,
       {nullify_missing_sql('Sample_id')} AS Sample_id,
       {nullify_missing_sql('Marker_id')} AS Marker_id,
       {nullify_missing_sql('Gt')} AS Gt
FROM (SELECT DISTINCT file_name, line_no, Sample_id, Marker_id, Gt FROM herring_calls) AS lines
"""

CONCAT_CELL_CALLS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, Sample_id, Marker_id, Gt FROM herring_calls
), cells AS (
  SELECT {nullify_missing_sql('Sample_id')} AS s, {nullify_missing_sql('Marker_id')} AS m,
         {nullify_missing_sql('Gt')} AS g
  FROM lines
)
SELECT s AS Sample_id, m AS Marker_id, string_agg(g, ' ' ORDER BY g) AS Gt,
       count(*) AS n_lines, count(g) AS n_values
FROM cells WHERE s IS NOT NULL AND m IS NOT NULL
GROUP BY s, m
"""

PREPARE_LONG_CALLS_SQL = """
SELECT ind AS Sample_id, Marker_id, Gt
FROM (SELECT * EXCLUDE (area, oName, pop) FROM herring_wide)
UNPIVOT INCLUDE NULLS (Gt FOR Marker_id IN (COLUMNS(* EXCLUDE (ind)))) AS long_rows
"""
