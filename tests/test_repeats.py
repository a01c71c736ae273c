"""Repeated lines and keys are found without sending every line to its partners; all lines are made up for the tests."""

import datetime as dt

from shoal.operators.repeats import with_crowded_keys
from shoal.sources.delivered import distinct_lines

DAY = dt.datetime(2021, 1, 1)
SCHEMA = "file_name string, line_no int, received_at timestamp, Sample_id string"


def _lines(spark, lines):
    return spark.createDataFrame([(f, n, DAY, f"S{n}") for f, n in lines], SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_files_that_came_once_are_not_shuffled(spark):
    lines = _lines(spark, [(f, n) for f in "ab" for n in range(1, 200)])
    assert "Exchange" not in _plan(distinct_lines(lines))
    assert distinct_lines(lines).count() == 398


def test_copies_of_a_line_count_once(spark):
    numbers = [-64, -1, 0, 1, 63, 64, 65, 128, 2**31 - 1]
    lines = [(f, n) for f in "ab" for n in numbers]
    found = distinct_lines(_lines(spark, lines + [("b", n) for n in numbers[2:]] + [("b", 64)] * 3))
    assert found.columns == ["file_name", "line_no", "received_at", "Sample_id"]
    assert sorted((r["file_name"], r["line_no"]) for r in found.collect()) == lines


def test_only_groups_with_a_repeated_key_are_kept(spark):
    calls = [(s, f"M{i}") for s in ("S1", "S2", "S3") for i in range(150)] + [("S2", "M149"), ("S4", "M0")]
    rows = spark.createDataFrame(calls, "key_a string, key_b string")
    assert {r["key_a"] for r in with_crowded_keys(rows, ["key_a"], "key_b").collect()} == {"S2"}
    assert with_crowded_keys(rows, ["key_a"], "key_b").count() == 151
