"""A delivered table is read again by each step of its load, not copied first; all lines are made up for the tests."""

import datetime as dt

from shoal.functions.convert import to_bigint
from shoal.plans import loads
from shoal.sources import delivered as lines_of_files
from shoal.specs import SALMON
from shoal.warehouse import Warehouse

DAY = dt.datetime(2021, 1, 1)
SCHEMA = "file_name string, line_no int, received_at timestamp, Sample_ID string, Probeset_ID string, Genotype string"


def _delivery(spark, folder):
    """Three files with a line delivered twice each; ``c.csv`` repeats a key of ``a.csv``."""
    calls = [("a.csv", 1, "S1", "1"), ("a.csv", 2, "S2", " 2.0"), ("b.csv", 1, "S3", "x"), ("c.csv", 1, "S2", "0"), ("d.csv", 1, "S4", "-1")]
    calls += [calls[0], calls[2], calls[3]]
    spark.createDataFrame([(f, n, DAY, s, "AX-1", g) for f, n, s, g in calls], SCHEMA).write.parquet(f"{folder}/salmon_calls.parquet")
    return str(folder)


def test_a_load_does_not_copy_the_lines_of_a_delivered_table(spark, tmp_path):
    source = _delivery(spark, tmp_path / "in")
    result = loads.load_table(spark, Warehouse(spark, str(tmp_path / "wh")), SALMON, "salmon_calls", source)
    assert any("salmon_calls.parquet" in f for f in result.staged.inputFiles())
    assert sorted((r["Sample_ID"], r["Genotype"]) for r in result.stored.collect()) == [("S1", 1), ("S2", 2), ("S4", -1)]
    outcomes = {r["file_name"]: (r["lines"], r["reason"]) for r in result.files.collect()}
    assert outcomes == {"a.csv": (2, None), "b.csv": (1, "type"), "c.csv": (1, "key_stored"), "d.csv": (1, None)}


def test_repeated_files_are_found_by_name_or_by_join_alike(spark, tmp_path, monkeypatch):
    delivered = lines_of_files.read_table(spark, _delivery(spark, tmp_path / "in"), "salmon_calls")
    by_name = sorted(lines_of_files.distinct_lines(delivered, reread=True).collect())
    monkeypatch.setattr(lines_of_files, "MOST_NAMES", 1)
    assert by_name == sorted(lines_of_files.distinct_lines(delivered).collect())
    assert len(by_name) == 5


def test_only_plain_whole_numbers_convert(spark):
    texts = {
        "7": 7, " -7 ": -7, "+7": 7, "007": 7, "-0": 0, "7.": 7, "7.00": 7, "7.5": None, "7e1": None, "\t7": None, "7\n": None, "": None,
        "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-9223372036854775808": -(2**63), "NaN": None, ".0": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["n"] for r in rows.select("t", to_bigint(rows["t"]).alias("n")).collect()} == texts
