"""Exports, reshaping and positions, on small made-up deliveries and on the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoal.operators.reshape import dense_array, dense_line
from shoal.plans import exports, loads, prepare
from shoal.plans.exports import HERRING_MATRIX, SALMON_MATRIX
from shoal.sources.delivered import read_table
from shoal.specs import HERRING, SALMON
from shoal.warehouse import Warehouse

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def delivered(spark, rows, columns, file_name="f1.csv", received=T0):
    """Rows as a delivered table: every field text, one file, lines numbered from 1."""
    data = [(*r, file_name, i + 1, received) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} STRING" for c in columns) + ", file_name STRING, line_no INT, received_at TIMESTAMP"
    return spark.createDataFrame(data, schema)


def test_herring_golden_matrix(spark):
    # made-up lab matrix and sample sheet
    wide = spark.createDataFrame(
        [("H1", "N", "o1", "p1", "AA", "CT"), ("H2", "S", "o2", "p2", "NA", "TT"),
         ("H3", "S", "o3", "p2", "AG", "CC"), ("H9", "W", "o9", "p3", "GG", "CC")],
        "ind STRING, area STRING, oName STRING, pop STRING, M2 STRING, M10 STRING",
    )
    long_rows = prepare.prepare_long_calls(wide)
    assert sorted(tuple(r) for r in long_rows.collect()) == sorted(
        [("H1", "M2", "AA"), ("H2", "M2", "NA"), ("H3", "M2", "AG"), ("H9", "M2", "GG"),
         ("H1", "M10", "CT"), ("H2", "M10", "TT"), ("H3", "M10", "CC"), ("H9", "M10", "CC")]
    )
    order = {(r["Sample_id"], r["Marker_id"]): (r["marker_pos"], r["line_pos"]) for r in prepare.long_order(wide).collect()}
    assert order[("H1", "M2")] == (1, 1) and order[("H9", "M10")] == (2, 8)

    wh = Warehouse.in_shared_dir(spark, "test-golden")
    calls_in = delivered(spark, [tuple(r) for r in long_rows.collect()], ["Sample_id", "Marker_id", "Gt"])
    calls = loads.load_delivered(spark, wh, HERRING, "herring_calls", calls_in).stored
    samples_in = delivered(
        spark,
        [("Faxaflói", "H1", "h1"), ("Þistilfjörður", "H2", "h2"), (None, "H3", "h3"), ("Faxaflói", "H4", "h4")],
        ["Pop_name", "Sample_id", "Short_sid"],
    )
    samples = loads.load_delivered(spark, wh, HERRING, "herring_samples", samples_in).stored

    lines = [r["line"] for r in exports.matrix_lines(calls, samples, HERRING_MATRIX).orderBy("position").collect()]
    assert lines == ["Sample_id;Short_sid;Pop_name;M10;M2", "H1;h1;Faxaflói;CT;AA", "H2;h2;Þistilfjörður;TT;"]
    m = {r["Sample_id"]: r["calls"] for r in exports.matrix(calls, samples, HERRING_MATRIX).collect()}
    assert m == {"H1": {"M10": "CT", "M2": "AA"}, "H2": {"M10": "TT", "M2": None}}


def test_salmon_golden_matrix_and_vectors(spark):
    wh = Warehouse.in_shared_dir(spark, "test-golden-salmon")
    samples_in = delivered(
        spark, [("A1", "a1", "ELL", "0", "2019-08-14"), ("A2", "a2", "LAX", "TRUE", None)],
        ["Sample_ID", "Short_ID", "River", "Hybrid", "Date_collected"],
    )
    calls_in = delivered(spark, [("A1", "AX-1", "0"), ("A1", "AX-2", "2"), ("A2", "AX-2", "-1")],
                         ["Sample_ID", "Probeset_ID", "Genotype"])
    samples = loads.load_delivered(spark, wh, SALMON, "salmon_samples", samples_in).stored
    calls = loads.load_delivered(spark, wh, SALMON, "salmon_calls", calls_in).stored
    lines = [r["line"] for r in exports.matrix_lines(calls, samples, SALMON_MATRIX).orderBy("position").collect()]
    assert lines == ["Sample_ID;Short_ID;River;AX-1;AX-2", "A1;a1;ELL;0;2", "A2;a2;LAX;;-1"]
    vectors = {r["Sample_ID"]: r["genotypes"] for r in exports.genotype_vectors(calls, samples, SALMON_MATRIX).collect()}
    assert vectors == {"A1": [0, 2], "A2": [None, -1]}


def test_fields_with_separators_are_quoted(spark):
    wh = Warehouse.in_shared_dir(spark, "test-quoting")
    calls_in = delivered(spark, [('a"b;c', "m.1", "AA"), ('a"b;c', "m1", None), ('a"b;c', "M1", "GG")],
                         ["Sample_id", "Marker_id", "Gt"])
    samples_in = delivered(spark, [('a"b;c', "s", "Vík")], ["Sample_id", "Short_sid", "Pop_name"])
    calls = loads.load_delivered(spark, wh, HERRING, "herring_calls", calls_in).stored
    samples = loads.load_delivered(spark, wh, HERRING, "herring_samples", samples_in).stored
    lines = [r["line"] for r in exports.matrix_lines(calls, samples, HERRING_MATRIX).orderBy("position").collect()]
    # three separate columns; upper case sorts first
    assert lines == ["Sample_id;Short_sid;Pop_name;M1;m.1;m1", '"a""b;c";s;Vík;GG;AA;']


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matrix_lines_match_brute_force(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    wh = Warehouse.in_shared_dir(spark, f"test-lines-{folder}")
    calls = loads.load_table(spark, wh, SALMON, "salmon_calls", source).stored
    samples = loads.load_table(spark, wh, SALMON, "salmon_samples", source).stored
    got = [r["line"] for r in exports.matrix_lines(calls, samples, SALMON_MATRIX).orderBy("position").collect()]

    c = calls.toPandas()
    s = samples.toPandas()[["Sample_ID", "Short_ID", "River"]]
    j = c.merge(s, on="Sample_ID").dropna(subset=["Short_ID", "River", "Probeset_ID"])
    domain = sorted(j["Probeset_ID"].unique(), key=lambda x: x.encode("utf-8"))
    want = [";".join(["Sample_ID", "Short_ID", "River", *domain])]
    for key, g in sorted(j.groupby(["Sample_ID", "Short_ID", "River"]), key=lambda kv: [x.encode() for x in kv[0]]):
        cells = dict(zip(g["Probeset_ID"], g["Genotype"]))
        want.append(";".join([*key, *["" if p not in cells else str(int(cells[p])) for p in domain]]))
    assert got == want

    # tiles of any width give the same lines
    tiled = exports.lines_of(exports.exported_rows(calls, samples, SALMON_MATRIX), SALMON_MATRIX, tile=7)
    assert [r["line"] for r in tiled.orderBy("position").collect()] == want

    positions = exports.marker_domain(calls, samples, SALMON_MATRIX, "probeset_id").orderBy("position").collect()
    assert [r["probeset_id"] for r in positions] == domain
    assert [r["position"] for r in positions] == list(range(1, len(domain) + 1))


def test_positions_are_gap_free_across_partitions(spark):
    from shoal.operators.ranking import with_positions

    df = spark.range(0, 5000).select((F.col("id") % 997).cast("string").alias("k"), "id")
    ranked = with_positions(df, [F.col("k"), F.col("id")], partitions=7).toPandas()
    assert sorted(ranked["position"]) == list(range(1, 5001))
    expected = ranked.sort_values(["k", "id"], key=lambda s: s if s.name == "id" else s.map(lambda x: x.encode()))
    assert list(expected["position"]) == list(range(1, 5001))


def test_unpivot_rejects_missing_metadata(spark):
    wide = spark.createDataFrame([("H1", "N", "p1", "AA")], "ind STRING, area STRING, pop STRING, M1 STRING")
    with pytest.raises(ValueError):
        prepare.prepare_long_calls(wide)


def test_unpivot_then_pivot_restores_the_matrix(spark, sf001):
    wide = read_table(spark, sf001, "herring_wide").dropDuplicates()
    long_rows = prepare.prepare_long_calls(wide)
    assert long_rows.count() == wide.count() * (len(wide.columns) - 4)
    back = exports.pivot_calls(long_rows, HERRING_MATRIX).collect()
    original = {r["ind"]: {c: r[c] for c in wide.columns[4:]} for r in wide.collect()}
    assert {r["Sample_id"]: dict(r["calls"]) for r in back} == original


def test_concat_keeps_repeats_in_code_point_order(spark):
    # made-up raw lines: one cell delivered three times
    raw = delivered(spark, [("S1", "M1", "GG"), ("S1", "M1", "AA"), ("S1", "M1", "GG"), ("S1", "M2", "NA")],
                    ["Sample_id", "Marker_id", "Gt"])
    got = {(r["Sample_id"], r["Marker_id"]): (r["Gt"], r["n_lines"], r["n_values"]) for r in prepare.concat_cell_calls(raw).collect()}
    assert got == {("S1", "M1"): ("AA GG GG", 3, 3), ("S1", "M2"): (None, 1, 0)}


def test_gaps_are_filled_in_rows_of_any_density(spark):
    rows = spark.createDataFrame(
        [(0, [(1, "a"), (2, None), (3, "c")]), (1, [(2, "b")]), (2, [])], "id int, entries array<struct<p:int,v:string>>"
    )
    dense = rows.select(dense_array(F.col("entries"), 3, "string"), dense_line(F.col("entries"), F.lit(3))).orderBy("id")
    assert [tuple(r) for r in dense.collect()] == [
        (["a", None, "c"], "a;;c"), ([None, "b", None], ";b;"), ([None, None, None], ";;"),
    ]
