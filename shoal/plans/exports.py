"""Export jobs: stored calls joined to sample metadata, reshaped to a sample-by-marker matrix.

The export query joins calls to samples on exactly equal sample id (inner),
keeps the sample's short id and population (herring) or river (salmon), drops
rows whose index or marker is null, and spreads each sample's calls over the
marker domain: the distinct markers left, in code-point order. The marker panel
table plays no part. The matrix is written as one ';'-separated UTF-8 file
with a header, lines in code-point order of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import quote_field
from shoal.operators.ranking import with_positions
from shoal.operators.reshape import dense_array, dense_line, domain_positions, positional_entries, to_map
from shoal.session import materialize
from shoal.sources.sinks import write_single_text_file

#: Markers in a tile of the matrix.
TILE_MARKERS = 10_000


@dataclass(frozen=True)
class MatrixSpec:
    sample: str
    short_id: str
    group: str
    marker: str
    value: str

    @property
    def index(self) -> list[str]:
        return [self.sample, self.short_id, self.group]


HERRING_MATRIX = MatrixSpec("Sample_id", "Short_sid", "Pop_name", "Marker_id", "Gt")
SALMON_MATRIX = MatrixSpec("Sample_ID", "Short_ID", "River", "Probeset_ID", "Genotype")


def call_rows(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """Every stored call with its sample's metadata: five columns, nulls kept, nothing filtered."""
    meta = samples.select(m.sample, m.short_id, m.group)
    return calls.join(meta, m.sample).select(m.sample, m.short_id, m.group, m.marker, m.value)


def export_rows(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """Joined calls whose short id, group and marker are all present."""
    return call_rows(calls, samples, m).dropna(subset=[m.short_id, m.group, m.marker])


def exported_rows(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """The export's rows, joined once and written, for all that is made of them."""
    return materialize(export_rows(calls, samples, m), "exported-rows")


def matrix(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """One row per exported sample: the index and a map from marker to call."""
    return matrix_of(export_rows(calls, samples, m), m)


def matrix_of(rows: DataFrame, m: MatrixSpec) -> DataFrame:
    """The matrix of rows that are joined already."""
    return to_map(rows, m.index, m.marker, m.value)


def marker_domain(calls: DataFrame, samples: DataFrame, m: MatrixSpec, name: str) -> DataFrame:
    """The matrix columns: ``name``, position (code-point rank) and samples carrying it."""
    rows = export_rows(calls, samples, m)
    return domain_positions(rows, m.marker, m.sample).select(
        F.col(m.marker).alias(name), "position", "samples"
    )


def matrix_order(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """Each exported sample's 1-based line position in code-point order of the index."""
    rows = export_rows(calls, samples, m).select(*m.index).distinct()
    return with_positions(rows, [F.col(c) for c in m.index]).select(m.sample, "position")


def matrix_lines(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """The matrix file as text lines: position 0 is the header, then one line per sample."""
    return lines_of(exported_rows(calls, samples, m), m)


def lines_of(rows: DataFrame, m: MatrixSpec, tile: int = TILE_MARKERS) -> DataFrame:
    """The matrix file's lines from rows that are joined already and written.

    Calls are gathered in tiles of one sample and ``tile`` markers, so no task gathers all
    calls of a very wide panel. Each tile is rendered to text, gaps becoming empty cells, and
    a sample's tiles make up its line. Only the domain's size reaches the driver.
    """
    domain = materialize(domain_positions(rows, m.marker, m.sample), "marker-domain")
    size = domain.count()
    at = F.col("position") - 1
    tiles = domain.withColumns({"_tile": F.floor(at / tile).cast("int") + 1, "position": (at % tile + 1).cast("int")})
    cells = positional_entries(rows, [*m.index, "_tile"], tiles, m.marker, quote_field(F.col(m.value).cast("string")), ["_tile"])
    # a tile's width; the last one may be narrower
    width = F.least(F.lit(tile), size - (F.col("_tile") - 1) * tile)
    texts = cells.select(*m.index, F.struct(F.col("_tile").alias("p"), dense_line(F.col("_entries"), width).alias("v")).alias("_text"))
    count = -(-size // tile)
    gathered = texts.groupBy(*m.index).agg(F.sort_array(F.collect_list("_text")).alias("_texts"))

    def filled(text: Column, i: Column) -> Column:
        return F.coalesce(text, F.repeat(F.lit(";"), (F.least(F.lit(tile), size - i * tile) - 1).cast("int")))

    index_text = [F.coalesce(quote_field(F.col(c)), F.lit("")) for c in m.index]
    calls_text = F.array_join(F.transform(dense_array(F.col("_texts"), count, "string"), filled), ";")
    body = gathered.select(*m.index, F.concat_ws(";", *index_text, calls_text).alias("line"))
    body = with_positions(body, [F.col(c) for c in m.index]).select("position", "line")
    header_names = F.transform(
        F.sort_array(F.collect_list(F.struct(F.col("position"), quote_field(F.col(m.marker)).alias("t")))),
        lambda x: x["t"],
    )
    header = domain.agg(F.concat_ws(";", F.lit(";".join(m.index)), F.when(F.count("*") > 0, F.array_join(header_names, ";"))).alias("line"))
    return header.select(F.lit(0).cast("long").alias("position"), "line").unionByName(body)


def genotype_vectors(calls: DataFrame, samples: DataFrame, m: MatrixSpec) -> DataFrame:
    """One row per exported sample: the index and an array over the domain, null where no call."""
    rows = export_rows(calls, samples, m)
    domain = domain_positions(rows, m.marker, m.sample)
    size = domain.count()
    value_type = dict(rows.dtypes)[m.value]
    entries = positional_entries(rows, m.index, domain, m.marker, F.col(m.value))
    return entries.select(*m.index, dense_array(F.col("_entries"), size, value_type).alias("genotypes"))


def pivot_calls(calls: DataFrame, m: MatrixSpec) -> DataFrame:
    """Stored calls to one row per sample with a marker -> call map; nothing joined or filtered
    beyond dropping rows with a null sample or marker."""
    rows = calls.dropna(subset=[m.sample, m.marker])
    return to_map(rows, [m.sample], m.marker, m.value)


def write_matrix_file(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Write matrix lines, in position order, as one UTF-8 file at ``path``, replacing it."""
    return write_single_text_file(spark, lines, "position", "line", path)


def unvalidated_matrix(calls_lines: DataFrame, sample_lines: DataFrame) -> DataFrame:
    """Matrix straight from raw delivered lines, before any key validation.

    Sample lines reduce to distinct (Sample_id, Short_sid, Pop_name) triples;
    call lines collapse per (Sample_id, Marker_id) to their non-null calls sorted
    and joined with one space (null when none) before the join, so repeated
    deliveries never gather in one task. One row per triple with a map from
    marker to the joined calls.
    """
    from shoal.operators.reshape import collapse_values

    m = HERRING_MATRIX
    triples = sample_lines.select(*m.index).dropna(subset=[m.short_id, m.group]).distinct()
    cells = collapse_values(calls_lines.dropna(subset=[m.sample, m.marker]), [m.sample, m.marker], m.value)
    return to_map(cells.join(triples, m.sample), m.index, m.marker, m.value)
