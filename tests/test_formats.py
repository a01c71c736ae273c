"""Files for other genetic programs, part files and the lab matrix load; all small rows are made up for the tests."""

import math
import os

import pytest
from shoal.plans import genetics, jobs, loads
from shoal.specs import HERRING
from shoal.warehouse import Warehouse

SAMPLES = "Sample_id string, Short_sid string, Pop_name string, Maturity string"
CALLS = "Sample_id string, Marker_id string, Gt string"


def in_order(lines) -> list[str]:
    rows = lines.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(rows[0]["position"], rows[0]["position"] + len(rows)))
    return [r["line"] for r in rows]


def test_stock_assignment(spark):
    samples = [("P1", "a", "P", "Spawning"), ("Q1", "b", "Q", "spawning"), ("N1", "c", None, "spawning"),
               ("F1", "d", "Z", "feeding"), ("F2", "e", None, "FEEDING"), ("F3", "f", "Z", "feeding"), ("O1", "g", "Z", None)]
    calls = [("P1", "M1", "AA"), ("Q1", "M1", "ag"), ("N1", "M1", "TT"), ("Q1", "M2", "CC"), ("F1", "M1", "AG"),
             ("F1", "M2", "CC"), ("F2", "M3", "CT"), ("F3", "M1", "NA"), ("O1", "M1", "CC"), ("F2", None, "AA")]
    frames = spark.createDataFrame(calls, CALLS), spark.createDataFrame(samples, SAMPLES)
    found = {r["Sample_id"]: tuple(r)[1:] for r in genetics.stock_assignment(*frames).collect()}
    assert set(found) == {"F1", "F2"}
    # M1 has letters A and G: Q's shares are 1.5 of 3 each; M2 has C alone
    assert found["F1"] == ("Z", 2, "Q", pytest.approx(math.log(2 * 0.5 * 0.5)))
    # no stock has M3, so all are equally likely and the first is taken
    assert found["F2"] == (None, 1, "P", pytest.approx(math.log(0.5)))
    none = genetics.stock_assignment(frames[0], frames[1].where("lower(Maturity) = 'feeding'")).collect()
    assert {tuple(r)[3:] for r in none} == {(None, None)} and len(none) == 2


def test_lab_matrix_is_added_whole_or_not_at_all(spark):
    wh = Warehouse.in_shared_dir(spark, "test-lab-matrix")
    wh.create_empty("herring", HERRING.table("Genotypes"))
    wh.append("herring", "Genotypes", spark.createDataFrame([("H1", "M1", "AA")], CALLS))
    schema = "ind string, area string, oName string, pop string, M2 string, M3 string"
    fresh = spark.createDataFrame([("H1", "a", "o", "p", "CC", "NA")] * 2, schema)
    path = f"{wh.root}/exports/lab.csv"
    stored = {tuple(r) for r in loads.load_lab_matrix(wh, fresh, path).stored.collect()}
    assert stored == {("H1", "M1", "AA"), ("H1", "M2", "CC"), ("H1", "M3", None)}
    with open(path.removeprefix("file://"), encoding="utf-8") as f:
        assert f.read() == '"Sample_id";"Marker_id";"Gt"\n"H1";"M2";"CC"\n"H1";"M3";"NA"\n'
    clash = spark.createDataFrame([("H2", "a", "o", "p", "CC", "TT"), ("H1", "a", "o", "p", "GG", "TT")], schema)
    result = loads.load_lab_matrix(wh, clash, path)
    assert {tuple(r) for r in result.stored.collect()} == stored
    assert [r["reason"] for r in result.files.collect()] == ["key_stored"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_agree_on_delivered_tables(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    lines = in_order(jobs.herring_matrix_lines(spark, source))
    assert in_order(jobs.export_herring_matrix_parts(spark, source)) == lines
    exported = {r["Sample_id"]: r["calls"] for r in jobs.export_herring_matrix(spark, source).collect()}
    with_lab = {r["Sample_id"]: r["calls"] for r in jobs.load_lab_matrix(spark, source).collect()}
    assert all(calls.items() <= with_lab[fish].items() for fish, calls in exported.items())
    genepop = in_order(jobs.export_herring_genepop(spark, source))
    assert sum(" , " in line for line in genepop) <= len(exported)
    width = {len(r["genotypes"]) for r in jobs.export_salmon_plink(spark, source).collect()}
    assert width <= {jobs.salmon_genotype_vectors(spark, source).count()}
    assert jobs.herring_stock_assignment(spark, source).where("markers < 1").isEmpty()
