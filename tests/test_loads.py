"""Loads judged file by file must match a brute-force sequential load."""

from collections import Counter

import pandas as pd
import pytest

from shoal.plans import loads
from shoal.sources.delivered import read_table
from shoal.specs import HERRING, SALMON
from shoal.warehouse import Warehouse
from tests import reference as ref

CASES = [(dataset, source) for dataset in (HERRING, SALMON) for source, _ in dataset.deliveries]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(("dataset", "table"), CASES, ids=[c[1] for c in CASES])
def test_load_matches_sequential_reference(spark, data_root, folder, dataset, table):
    source = f"{data_root}/{folder}"
    wh = Warehouse.in_shared_dir(spark, f"test-{folder}")
    result = loads.load_table(spark, wh, dataset, table, source)
    spec = dataset.table(dataset.target_of(table))

    raw = read_table(spark, source, table).toPandas()
    typed = ref.typed_columns(spec)
    reasons, stored = ref.sequential_load(raw, [list(k) for k in spec.keys], typed, list(spec.not_null))

    got = {r["file_name"]: r["reason"] for r in result.files.collect()}
    assert got == reasons

    accepted = {f for f, r in reasons.items() if r is None}
    expected_rows = raw.drop_duplicates(["file_name", "line_no"])
    expected_rows = expected_rows[expected_rows.file_name.isin(accepted)]
    rows = (ref.values(r, spec.column_names, typed) for r in expected_rows.to_dict("records"))
    assert Counter(map(tuple, result.stored.collect())) == Counter(rows)

    if table.endswith("_calls"):
        key_cols = list(spec.primary_key)
        conflicts = {(r["file_name"], r["line_no"]): r["stored_file"] for r in result.conflicts.collect()}
        want = {}
        lines = raw.drop_duplicates(["file_name", "line_no"])
        order = lines.groupby("file_name")["received_at"].min().rank(method="first").to_dict()
        for r in lines.to_dict("records"):
            k = (0, *[ref.norm(r[c]) for c in key_cols])
            if None in k:
                continue
            owner = stored.get(k)
            if owner is not None and order[owner] < order[r["file_name"]]:
                want[(r["file_name"], r["line_no"])] = owner
        assert conflicts == want


def test_catch_types_strict_and_lenient(spark, sf001):
    wh = Warehouse.in_shared_dir(spark, "test-catch")
    strict = loads.load_table(spark, wh, HERRING, "herring_catch", sf001)
    from shoal.functions.convert import LENIENT

    lenient = loads.load_table(spark, wh, HERRING, "herring_catch", sf001, LENIENT)
    s = {r["file_name"]: r["accepted"] for r in strict.files.collect()}
    le = {r["file_name"]: r["accepted"] for r in lenient.files.collect()}
    # files accepted strictly stay accepted with the options on
    assert all(le[f] for f, ok in s.items() if ok)
    assert sum(le.values()) >= sum(s.values())
    schema = dict(lenient.stored.dtypes)
    assert schema["Date_time_collect"] == "timestamp_ntz"
    assert schema["Latitute"] == "double" and schema["Age"] == "bigint"


def test_rejected_file_leaves_table_unchanged(spark):
    # made-up delivery: file b repeats a key of file a, file c repeats one within itself
    rows = pd.DataFrame(
        {
            "Sample_id": ["S1", "S2", "S1", "S3", "S4", "S4", "S5"],
            "Marker_id": ["M1", "M1", "M1", "M1", "M1", "M1", "M1"],
            "Gt": ["AA", "AG", "GG", "AA", "AA", "AG", "NA"],
            "file_name": ["a.csv", "a.csv", "b.csv", "b.csv", "c.csv", "c.csv", "d.csv"],
            "line_no": [1, 2, 1, 2, 1, 2, 1],
            "received_at": pd.to_datetime(["2021-01-01"] * 2 + ["2021-02-01"] * 2 + ["2021-03-01"] * 2 + ["2021-04-01"], utc=True),
        }
    )
    wh = Warehouse.in_shared_dir(spark, "test-small")
    result = loads.load_delivered(spark, wh, HERRING, "herring_calls", spark.createDataFrame(rows))
    reasons = {r["file_name"]: r["reason"] for r in result.files.collect()}
    assert reasons == {"a.csv": None, "b.csv": "key_stored", "c.csv": "key_in_file", "d.csv": None}
    stored = sorted(tuple(r) for r in result.stored.collect())
    assert stored == [("S1", "M1", "AA"), ("S2", "M1", "AG"), ("S5", "M1", None)]
    faults = sorted((r["file_name"], r["line_no"], r["reason"]) for r in result.line_faults.collect())
    assert faults == [("b.csv", 1, "key_stored"), ("c.csv", 1, "key_in_file"), ("c.csv", 2, "key_in_file")]
    # a rerun on the same input gives the same table
    again = loads.load_delivered(spark, wh, HERRING, "herring_calls", spark.createDataFrame(rows))
    assert sorted(tuple(r) for r in again.stored.collect()) == stored


def test_chain_of_resends_is_resolved_in_order(spark):
    # made-up delivery: a-b share k1, b-c share k2, c-d share k3; a accepted, b rejected, c accepted, d rejected
    rows = pd.DataFrame(
        {
            "Sample_id": ["k1", "k1", "k2", "k2", "k3", "k3"],
            "Marker_id": ["M"] * 6,
            "Gt": ["AA"] * 6,
            "file_name": ["a", "b", "b", "c", "c", "d"],
            "line_no": [1, 1, 2, 1, 2, 1],
            "received_at": pd.to_datetime(["2021-01-01", "2021-02-01", "2021-02-01", "2021-03-01", "2021-03-01", "2021-04-01"], utc=True),
        }
    )
    wh = Warehouse.in_shared_dir(spark, "test-chain")
    result = loads.load_delivered(spark, wh, HERRING, "herring_calls", spark.createDataFrame(rows))
    reasons = {r["file_name"]: r["reason"] for r in result.files.collect()}
    assert reasons == {"a": None, "b": "key_stored", "c": None, "d": "key_stored"}


def test_guarded_load_refuses_undeclared_names(spark, sf001):
    wh = Warehouse.in_shared_dir(spark, "test-guard")
    for name in ["samples", "Snp_list", "genotypes"]:
        with pytest.raises(KeyError):
            loads.guarded_load(spark, wh, HERRING, name, sf001)
    assert loads.guarded_load(spark, wh, HERRING, "Storage_info", sf001).count() == 0
    outcome = loads.guarded_load(spark, wh, SALMON, "Rivers", sf001)
    assert outcome.columns == ["file_name", "lines", "accepted", "reason"]
    assert outcome.count() > 0


def test_refresh_recreates_declared_schemas(spark):
    wh = Warehouse.in_shared_dir(spark, "test-refresh")
    for ds in (HERRING, SALMON):
        assert wh.refresh(ds) == ds.table_names
        for spec in ds.tables:
            df = wh.read(ds.name, spec.name)
            assert df.count() == 0
            assert [f.name for f in df.schema.fields] == spec.column_names
    assert dict(wh.read("herring", "Hafro_samples_info").dtypes)["Date_time_collect"] == "timestamp_ntz"
