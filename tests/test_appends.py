"""Appends read only the stored files that may hold one of their keys, and count once they are complete."""

import datetime as dt
import os

from shoal.plans import loads
from shoal.specs import HERRING
from shoal.warehouse import Warehouse

COLUMNS = ["Sample_id", "Marker_id", "Gt"]


def plate(spark, number, fish, markers=20):
    """A made-up call file: each fish at every marker."""
    received = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=number)
    calls = [(f, f"M{m}", "AG") for f in fish for m in range(markers)]
    rows = [(f"plate{number}.csv", i, received, *c) for i, c in enumerate(calls, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, Sample_id string, Marker_id string, Gt string")


def test_an_append_reads_only_files_that_may_hold_its_keys(spark, monkeypatch):
    wh = Warehouse.in_shared_dir(spark, "test-key-filters")
    wh.create_empty("herring", HERRING.table("Genotypes"))
    read = []
    found = loads.Warehouse.key_filters

    def watched(self, dataset, spec):
        filters = found(self, dataset, spec)
        files = filters.files
        filters.files = lambda *a: read.append(files(*a)) or read[-1]
        return filters

    monkeypatch.setattr(loads.Warehouse, "key_filters", watched)

    def append(number, fish):
        return loads.load_delivered(spark, wh, HERRING, "herring_calls", plate(spark, number, fish), recreate=False)

    for n in range(8):
        append(n, [f"H{n}-{i}" for i in range(30)])
    assert sum(map(len, read)) <= 1  # new fish: a filter errs for few keys in a thousand
    assert wh.read("herring", "Genotypes").count() == 8 * 30 * 20
    outcome = append(8, ["new", "H3-7"]).files.first()
    assert outcome["reason"] == "key_stored"
    batches = wh.batches("herring", "Genotypes")
    holders = {os.path.dirname(f) for f in read[-1]}
    assert len(holders) <= 2 < len(batches)
    held = spark.read.parquet(*read[-1])
    assert held.where("Sample_id = 'H3-7'").count() == 20


def test_every_declared_key_is_found_in_stored_rows(spark):
    # made-up samples: short ids are a second key, compared apart from the first
    wh = Warehouse.in_shared_dir(spark, "test-second-key")
    samples = HERRING.table("Samples")
    wh.create_empty("herring", samples)
    wh.append("herring", "Samples", spark.createDataFrame([("S1", "a", 1, "Vík", None), ("S2", None, 1, "Vík", None)], samples.ddl))
    rows = [("one", "S3", "a"), ("two", "a", "S1"), ("three", "S2", "z"), ("four", "S4", None)]
    lines = spark.createDataFrame([(f, 1, s, i) for f, s, i in rows], "file_name string, line_no int, Sample_id string, Short_sid string")
    judged = loads.judge_delivery(wh, HERRING, "Samples", lines.selectExpr("*", "timestamp'2024-01-01' received_at"), beside_stored=True)
    assert {r["file_name"]: r["reason"] for r in judged.files.collect()} == {
        "one": "key_stored", "two": None, "three": "key_stored", "four": None,
    }


def test_an_append_that_broke_off_leaves_the_table_as_it_was(spark):
    wh = Warehouse.in_shared_dir(spark, "test-broken-append")
    wh.overwrite("herring", "Genotypes", spark.createDataFrame([("S1", "M1", "AA")], HERRING.table("Genotypes").ddl))
    wh.append("herring", "Genotypes", spark.createDataFrame([("S2", "M1", "AA")], HERRING.table("Genotypes").ddl))
    whole = {tuple(r) for r in wh.read("herring", "Genotypes").collect()}
    wh.append("herring", "Genotypes", spark.createDataFrame([("S3", "M1", "AA")], HERRING.table("Genotypes").ddl))
    (last,) = [b for b in wh.batches("herring", "Genotypes") if not spark.read.parquet(b).where("Sample_id = 'S3'").isEmpty()]
    os.rename(f"{last.removeprefix('file:')}/_SUCCESS", f"{last.removeprefix('file:')}/_started")  # as if its commit had not ended
    assert {tuple(r) for r in wh.read("herring", "Genotypes").collect()} == whole
