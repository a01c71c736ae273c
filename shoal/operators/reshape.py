"""Reshaping genotype calls between long and wide forms.

Long form is the stored shape: one row per (sample, marker) call. Wide panels
reach tens of thousands of markers, where Spark's ``pivot`` on string values
is unusable, so the wide form here is a per-sample map (marker -> call) or a
fixed-order array. Column positions come from a distributed ranking of the
marker domain, so neither the calls nor the domain pass through the driver;
only the domain's size does.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.ranking import with_positions


@dataclass(frozen=True)
class WideMatrix:
    """A sample-by-marker matrix of any width: its header, and each row's cells as one array.

    Neither the plan nor the schema grows with the number of markers.
    """

    columns: list[str]
    rows: DataFrame  # cells array<string>

    @classmethod
    def of(cls, wide: DataFrame | WideMatrix) -> WideMatrix:
        """The matrix itself, or that of a table with one column for each marker."""
        if isinstance(wide, cls):
            return wide
        names = [f"_c{i}" for i in range(len(wide.columns))]  # marker ids may differ only in letter case
        return cls(wide.columns, wide.toDF(*names).select(F.array(*[F.col(c).cast("string") for c in names]).alias("cells")))

    def distinct(self) -> WideMatrix:
        return WideMatrix(self.columns, self.rows.distinct())

    def table(self) -> DataFrame:
        """One text column for each header field, for callers that need columns."""
        return self.rows.select(*[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(self.columns)])

    def with_id(self, id_col: str, drop: list[str]) -> tuple[list[str], DataFrame]:
        """The markers' names, and (``id_col``, ``cells``) with the markers' cells alone.

        The id and the named metadata columns must all be present; markers are every other column.
        """
        absent = [c for c in [id_col, *drop] if c not in self.columns]
        if absent:
            raise ValueError(f"wide matrix lacks columns {absent}")
        others = [i for i, c in enumerate(self.columns) if c == id_col or c in drop]
        markers = [c for i, c in enumerate(self.columns) if i not in set(others)]
        if not markers:
            raise ValueError("wide matrix has no marker columns")
        cells = F.filter("cells", lambda _, i: ~i.isin(others))
        return markers, self.rows.select(F.get("cells", F.lit(self.columns.index(id_col))).alias(id_col), cells.alias("cells"))


def unpivot_cells(rows: DataFrame, markers: list[str], marker: str, value: str) -> DataFrame:
    """One row for each cell of ``rows``, nulls kept, in place of their array ``cells``.

    Adds ``marker_pos``, the 1-based position in ``markers``, the name there and the cell's text.
    A line that ends early lacks its last cells: they are null.
    """
    # one text for all names: a literal of its own for each would make the plan as wide as the panel
    names = F.from_json(F.lit(json.dumps(markers)), "array<string>")
    size = F.lit(len(markers))
    filled = F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.greatest(size - F.size("cells"), F.lit(0))))
    kept = [c for c in rows.columns if c != "cells"]
    cells = rows.select(*kept, F.posexplode(F.slice(filled, 1, size)).alias("_at", value))
    return cells.select(*kept, (F.col("_at") + 1).alias("marker_pos"), F.get(names, F.col("_at")).alias(marker), value)


def unpivot_wide(wide: DataFrame | WideMatrix, id_col: str, drop: list[str], marker: str, value: str) -> DataFrame:
    """Wide matrix to long rows, one for each input row and marker, with its ``marker_pos``."""
    markers, rows = WideMatrix.of(wide).with_id(id_col, drop)
    return unpivot_cells(rows, markers, marker, value)


def collapse_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: non-null values sorted by code point and joined with one space, repeats kept.

    Counts are pre-aggregated per (key, value) with a map-side combine, so a key
    repeated on millions of lines never gathers its lines in one task.
    Returns keys, ``value`` (null when none), n_lines, n_values.
    """
    per_value = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.array_join(
            F.flatten(
                F.transform(
                    F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), F.struct(value, "_n")))),
                    lambda x: F.array_repeat(x[value], x["_n"].cast("int")),
                )
            ),
            " ",
        ).alias("_joined"),
        F.sum("_n").alias("n_lines"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_n")).otherwise(0)).alias("n_values"),
    ).select(*keys, F.when(F.col("n_values") > 0, F.col("_joined")).alias(value), "n_lines", "n_values")


def to_map(rows: DataFrame, index: list[str], marker: str, value: str, name: str = "calls") -> DataFrame:
    """One row per index holding a map from marker to value; null values kept."""
    return rows.groupBy(*index).agg(F.map_from_entries(F.collect_list(F.struct(marker, value))).alias(name))


def domain_positions(rows: DataFrame, marker: str, sample: str) -> DataFrame:
    """Distinct markers with their 1-based code-point rank and sample count.

    ``rows`` hold a pair of sample and marker once, as keys of stored calls and samples do: so
    samples are counted where their rows are, and only counts are shuffled.
    """
    per_marker = rows.groupBy(marker).agg(F.count(sample).alias("samples"))
    return with_positions(per_marker, [F.col(marker)]).withColumn("position", F.col("position").cast("int"))


def positional_entries(
    rows: DataFrame, index: list[str], domain: DataFrame, marker: str, value: Column, with_domain: list[str] | None = None
) -> DataFrame:
    """Per index, its (position, value) entries sorted by domain position.

    The index may have columns of the domain, which ``with_domain`` names.

    The domain join is left to the planner: a small domain is broadcast after
    AQE has measured it, a large one is shuffled.
    """
    joined = rows.join(domain.select(marker, "position", *(with_domain or [])), marker)
    return joined.groupBy(*index).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position").alias("p"), value.alias("v")))).alias("_entries")
    )


def dense_array(entries: Column, size: int | Column, element_type: str) -> Column:
    """Array of ``size`` elements: entry values at their positions, null in the gaps.

    Only the gaps are made anew, as entries without a value; sorting puts them in their places.
    A ``size`` given as a column is at least 1.
    """
    if isinstance(size, int) and size <= 0:
        return F.array().cast(f"array<{element_type}>")
    every = F.sequence(F.lit(1), F.lit(size).cast("int"))
    gaps = F.transform(F.array_except(every, entries["p"]), lambda p: F.struct(p.alias("p"), F.lit(None).alias("v")))
    return F.sort_array(F.concat(entries, gaps))["v"].cast(f"array<{element_type}>")


def dense_line(entries: Column, size: Column, sep: str = ";") -> Column:
    """The entries' text values joined by ``sep`` over ``size`` columns, empty in the gaps."""
    return F.array_join(dense_array(entries, size, "string"), sep, "")
