"""Queries with a reference SQL statement must return the same rows in DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from shoal.plans import audits, prepare
from shoal.sources.delivered import read_table

CASES = [
    ("normalize_missing_calls", prepare.NORMALIZE_MISSING_CALLS_SQL, lambda s, d: prepare.normalize_missing_calls(read_table(s, d, "herring_calls"))),
    ("concat_cell_calls", prepare.CONCAT_CELL_CALLS_SQL, lambda s, d: prepare.concat_cell_calls(read_table(s, d, "herring_calls"))),
    ("prepare_long_calls", prepare.PREPARE_LONG_CALLS_SQL, lambda s, d: prepare.prepare_long_calls(read_table(s, d, "herring_wide"))),
    ("not_null_violations", audits.NOT_NULL_VIOLATIONS_SQL, lambda s, d: audits.not_null_violations(s, d)),
    ("unique_violations", audits.UNIQUE_VIOLATIONS_SQL, lambda s, d: audits.unique_violations(s, d)),
    ("marker_case_collisions", audits.MARKER_CASE_COLLISIONS_SQL, lambda s, d: audits.marker_case_collisions(s, d)),
]

TABLES = ["herring_calls", "herring_wide", "herring_samples", "herring_markers", "salmon_calls", "salmon_samples", "salmon_rivers"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql,build", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql, build):
    source = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    df = build(spark, source)
    expected = con.execute(f"SELECT * FROM ({sql}) AS q").fetchall()
    expected_cols = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols]
    got = [tuple(r) for r in df.collect()]
    assert _bag(got) == _bag(expected)
