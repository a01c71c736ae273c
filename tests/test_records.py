"""Many tasks read one file, though quoted fields hold line breaks; panels may have any number of markers."""

import csv
import io
import random
import time

import pytest
from pyspark.sql import functions as F

from shoal.operators.reshape import WideMatrix, unpivot_wide
from shoal.plans import prepare
from shoal.session import materialize
from shoal.sources.csv import LATIN1, UTF8, scan_delimited, scan_wide_matrix
from shoal.sources.raw_files import parse_files, raw_files


@pytest.mark.parametrize(("encoding", "end"), [(UTF8, "\n"), (LATIN1, "\r\n")])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, encoding, end):
    # made-up fields: quotes, separators, accents and line breaks, so that block borders fall inside quoted fields
    random.seed(7)
    parts = ["a", "síld", ";", '"', '""', "\n", "\r\n", "\n\n", " ", "1,5", ""]
    rows = [["".join(random.choices(parts, k=random.randint(0, 6))) for _ in range(3)] for _ in range(3000)]
    text = io.StringIO()
    writer = csv.writer(text, delimiter=";", lineterminator=end)
    writer.writerows([["Sample_id", "Short_sid", "Pop_name"], *rows])
    (tmp_path / "big.csv").write_bytes(text.getvalue().encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = scan_delimited(spark, str(tmp_path), ["Pop_name", "Sample_id", "Short_sid"], encoding=encoding).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.Sample_id, r.Short_sid, r.Pop_name) for r in found) == [
        (i, *(x or None for x in r)) for i, r in enumerate(rows, 1)
    ]


def test_a_field_that_is_never_closed(spark, tmp_path):
    # made-up file that ends inside a quoted field
    (tmp_path / "cut.csv").write_text('Sample_id;Pop_name\nA1;"Vík\nA2;Nes\n', encoding="latin-1")
    with pytest.raises(Exception, match="not closed in cut.csv"):
        scan_delimited(spark, str(tmp_path), ["Sample_id"], encoding=LATIN1).collect()
    (row,) = parse_files(raw_files(spark, str(tmp_path), "herring", "Samples")).collect()
    assert (row["file_name"], row["refused"], row["line_no"]) == ("cut.csv", "open_quote", None)


def test_fifty_thousand_markers_become_long_rows_in_one_stage(spark, tmp_path):
    # made-up panel of three fish
    markers = [f"AX-{i:06d}" for i in range(50_000)]
    lines = [["ind", "area", "oName", "pop", *markers]]
    lines += [[f"H{n}", "a", "o", "p", *("AG" if (i + n) % 7 else "" for i in range(50_000))] for n in range(3)]
    (tmp_path / "lab.csv").write_text("".join(";".join(x) + "\n" for x in lines), encoding="utf-8")
    start = time.time()
    wide = scan_wide_matrix(spark, str(tmp_path / "lab.csv"))
    rows = unpivot_wide(wide, "ind", ["area", "oName", "pop"], "Marker_id", "Gt")
    written = WideMatrix(wide.columns, materialize(wide.rows))
    plan = unpivot_wide(written, "ind", ["area", "oName", "pop"], "Marker_id", "Gt")._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan
    counted = rows.agg(F.count("*"), F.count("Gt"), F.countDistinct("Marker_id"), F.max("marker_pos")).first()
    assert tuple(counted) == (150_000, sum(c != "" for x in lines[1:] for c in x[4:]), 50_000, 50_000)
    ordered = prepare.long_order(wide)
    assert tuple(ordered.where("line_pos in (1, 2, 4)").orderBy("line_pos").select("Sample_id", "Marker_id", "Gt").collect()[2]) == (
        "H0", "AX-000001", "AG"
    )
    assert ordered.select("line_pos").distinct().count() == 150_000
    assert time.time() - start < 120


def test_only_samples_are_sorted_for_the_line_order(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/herring_wide.parquet")
    rows = prepare.long_order(wide).collect()
    expected = sorted((r["marker_pos"], r["Sample_id"], r["Gt"] is not None, r["Gt"] or "") for r in rows)
    found = [(r["marker_pos"], r["Sample_id"], r["Gt"] is not None, r["Gt"] or "") for r in sorted(rows, key=lambda r: r["line_pos"])]
    assert found == expected
    assert [r["line_pos"] for r in sorted(rows, key=lambda r: r["line_pos"])] == list(range(1, len(rows) + 1))
