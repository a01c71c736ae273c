"""Headed files, appends to filled tables and strict values, on rows made up for the tests."""

from shoal.functions.convert import to_bigint, to_date, to_double
from shoal.plans import loads, prepare
from shoal.sources.csv import LATIN1, UTF8, scan_delimited, scan_wide_matrix
from shoal.specs import HERRING
from shoal.warehouse import Warehouse

COLUMNS = ["Sample_id", "Short_sid", "Pop_name"]


def test_files_of_other_widths_and_orders_bind_by_their_own_header(spark, tmp_path):
    for encoding in (LATIN1, UTF8):
        folder = tmp_path / encoding
        folder.mkdir()
        (folder / "vor síld+1.csv").write_text("Pop_name;Sample_id\nÞistill;A1\n", encoding=encoding)
        (folder / "wide.csv").write_text('Sample_id;Extra;Short_sid;Pop_name\nB1;x;b;"Eyja;fj"\nB2;;;\n', encoding=encoding)
        rows = scan_delimited(spark, str(folder), COLUMNS, encoding=encoding).collect()
        assert sorted((r.file_name, r.line_no, *(r[c] for c in COLUMNS)) for r in rows) == [
            ("vor síld+1.csv", 1, "A1", None, "Þistill"),
            ("wide.csv", 1, "B1", "b", "Eyja;fj"),
            ("wide.csv", 2, "B2", None, None),
        ]


def _batch(spark, name, rows, header="SAMPLE_ID string, short_sid string"):
    data = [(name, i + 1, *r) for i, r in enumerate(rows)]
    lines = spark.createDataFrame(data, f"file_name string, line_no int, {header}")
    return lines.selectExpr("*", "timestamp'2024-01-01 00:00:00' AS received_at")


def test_appends_keep_stored_rows_and_refuse_stored_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))

    def append(batch):
        return loads.append_by_name(spark, wh, HERRING, "Samples", batch)

    append(_batch(spark, "one", [("A1", "a"), ("A2", "b")]))
    second = append(_batch(spark, "two", [("A3", "c")]).union(_batch(spark, "three", [("A4", "d"), ("A2", "e")])))
    assert {(r.file_name, r.accepted) for r in second.files.collect()} == {("two", True), ("three", False)}
    assert sorted((r.Sample_id, r.Short_sid) for r in wh.read("herring", "Samples").collect()) == [
        ("A1", "a"), ("A2", "b"), ("A3", "c")
    ]
    try:
        append(_batch(spark, "four", [("A9", "x")], "Sample_id string, Unknown string"))
        raise AssertionError("an unknown column was accepted")
    except ValueError:
        assert wh.read("herring", "Samples").count() == 3


def test_a_final_line_break_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(to_bigint(df.v)).collect()] == [None, 12]
    assert [r[0] for r in df.select(to_double(df.v)).collect()] == [None, 12.0]
    dates = spark.createDataFrame([("2024-01-01\n",)], "v string")
    assert dates.select(to_date(dates.v)).first()[0] is None


def test_long_file_is_written_line_by_line_and_read_back(spark, tmp_path):
    wide = spark.createDataFrame(
        [("B", "x", "y", "z", 'A"G', ""), ("A", "x", "y", "z", None, "NA")],
        "ind string, area string, oName string, pop string, m2 string, M1 string",
    )
    path = str(tmp_path / "long.csv")
    prepare.write_long_calls(wide, path)
    assert open(path, encoding="utf-8").read().splitlines() == [
        '"Sample_id";"Marker_id";"Gt"', '"A";"m2";NA', '"B";"m2";"A""G"', '"A";"M1";"NA"', '"B";"M1";""',
    ]
    assert sorted(tuple(r) for r in prepare.read_long_calls(spark, path).collect()) == [
        ("A", "M1", "NA"), ("A", "m2", "NA"), ("B", "M1", ""), ("B", "m2", 'A"G')
    ]


def test_markers_that_differ_only_in_letter_case_keep_their_names(spark, tmp_path):
    # made-up lab matrix
    (tmp_path / "lab.csv").write_text("ind;area;oName;pop;M1;m1\nH1;a;o;p;AA;\nH2;a;o;p;NA;CC\n", encoding="utf-8")
    wide = scan_wide_matrix(spark, str(tmp_path / "lab.csv"))
    assert wide.columns == ["ind", "area", "oName", "pop", "M1", "m1"]
    assert {tuple(r) for r in prepare.prepare_long_calls(wide).collect()} == {
        ("H1", "M1", "AA"), ("H1", "m1", None), ("H2", "M1", "NA"), ("H2", "m1", "CC"),
    }


def test_results_stay_readable_when_their_table_is_replaced(spark):
    wh = Warehouse.in_shared_dir(spark, "test-versions")
    wh.overwrite("herring", "Samples", spark.range(3))
    earlier = wh.read("herring", "Samples")
    wh.overwrite("herring", "Samples", earlier.where("id > 0"))
    wh.append("herring", "Samples", spark.range(7, 8))
    assert {r["id"] for r in earlier.collect()} == {0, 1, 2}
    assert {r["id"] for r in wh.read("herring", "Samples").collect()} == {1, 2, 7}
