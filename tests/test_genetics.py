"""Genetic reports on hand-worked examples; all rows are made up for the tests."""

import pytest

from shoal.plans.genetics import control_error_rates, genotyping_backlog, population_fst


def test_population_fst(spark):
    # M1: A is 3 of 4 in P and 1 of 4 in Q; M2 shows three bases, M3 one: neither counts
    rows = [("P", "M1", "AA"), ("P", "M1", "ag"), ("Q", "M1", "AG"), ("Q", "M1", "GG"), ("Q", "M1", "--"),
            ("P", "M2", "AC"), ("Q", "M2", "GG"), ("P", "M3", "TT"), ("Q", "M3", "TT")]
    found = population_fst(spark.createDataFrame(rows, "Pop_name string, Marker_id string, Gt string")).collect()
    between, total = 0.25 - 2 * (0.75 * 0.25 / 3), 0.75 * 0.75 + 0.25 * 0.25
    assert [tuple(r)[:3] for r in found] == [("P", "Q", 1)]
    assert found[0]["fst"] == pytest.approx(between / total, abs=1e-11)


def test_control_error_rates(spark):
    # X1 agrees on 1, X2 ties and has no consensus; the last fish is no control
    rows = [("C", "X1", "1", "f", 1), ("C", "X1", "1.0", "g", 1), ("C", "X1", "2", "h", 1), ("C", "X2", "0", "f", 2),
            ("C", "X2", "2", "g", 2), ("C", "X2", "-1", "h", 2), ("C", None, "1", "k", 1), ("D", "X1", "0", "m", 1)]
    lines = spark.createDataFrame(rows, "Sample_ID string, Probeset_ID string, Genotype string, file_name string, line_no int")
    found = control_error_rates(lines.selectExpr("*", "timestamp'2021-01-01' as received_at"), "C")
    assert {tuple(r) for r in found.collect()} == {
        ("f", 2, 1, 0, 0.0), ("g", 2, 1, 0, 0.0), ("h", 1, 1, 1, 1.0), ("k", 0, 0, 0, None),
    }


def test_genotyping_backlog(spark):
    calls = spark.createDataFrame([("S1", "AG"), ("S2", "0")], "Sample_id string, Gt string")
    samples = spark.createDataFrame([(f"S{i}", f"s{i}", "P") for i in range(1, 5)], "Sample_id string, Short_sid string, Pop_name string")
    wide = spark.createDataFrame([("S3", "AA", "NA", "cc"), ("S4", "AA", "NA", None)], "ind string, pop string, `M.1` string, M2 string")
    kept = [("S2", 7, "B", "P", "A01", "DNA")] * 2 + [("s4", 8, "B", "P", "A02", "DNA")]
    specimens = spark.createDataFrame(kept, "Sample_id string, Specimen_id long, Box string, Plate_id string, Well string, Sample_type string")
    found = genotyping_backlog(calls, samples, wide, specimens, ["pop"])
    assert sorted(tuple(r)[:5] for r in found.collect()) == [("S2", "s2", "P", 7, "B"), ("S4", "s4", "P", None, None)]
