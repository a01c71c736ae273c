"""Audits against brute-force pandas versions over the odd tables."""

from collections import Counter

import pytest

from shoal.plans import audits
from shoal.specs import HERRING, SALMON
from shoal.sources.delivered import read_table
from tests import reference as ref

@pytest.mark.parametrize("dataset", [HERRING, SALMON], ids=["herring", "salmon"])
def test_type_violations_match_brute_force(spark, odd, dataset):
    got = Counter(tuple(r) for r in audits.type_violations(spark, dataset, odd).collect())
    want = Counter()
    for src, target in dataset.deliveries:
        spec = dataset.table(target)
        typed = {c: ref.CONVERTERS[spec.type_of(c)] for c in spec.typed_columns}
        if not typed:
            continue
        raw = read_table(spark, odd, src).toPandas().drop_duplicates(["file_name", "line_no"])
        for r in raw.to_dict("records"):
            for c, fn in typed.items():
                v = ref.norm(r[c])
                if v is not None and fn(v) is None:
                    want[(src, r["file_name"], r["line_no"], c, v)] += 1
    assert got == want


@pytest.mark.parametrize("dataset", [HERRING, SALMON], ids=["herring", "salmon"])
def test_primary_key_violations_match_brute_force(spark, odd, dataset):
    got = Counter(tuple(r) for r in audits.primary_key_violations(spark, dataset, odd).collect())
    want = Counter()
    for src, target in dataset.deliveries:
        spec = dataset.table(target)
        pk = list(spec.primary_key)
        raw = read_table(spark, odd, src).toPandas().drop_duplicates(["file_name", "line_no"])
        counts = Counter()
        for r in raw.to_dict("records"):
            vals = []
            for c in pk:
                v = ref.norm(r[c])
                if v is not None and spec.type_of(c) == "BIGINT":
                    v = ref.bigint(v)
                    v = None if v is None else str(v)
                vals.append(v)
            if None in vals:
                continue
            counts[(r["file_name"], vals[0], vals[1] if len(vals) > 1 else None)] += 1
        for (f, a, b), n in counts.items():
            if n > 1:
                want[(src, f, a, b, n)] += 1
    assert got == want


def test_foreign_key_orphans_and_lengths(spark):
    # made-up stored tables: one orphan river code in lower case, one over-long short id
    samples = spark.createDataFrame(
        [("A1", "a1", "ELL"), ("A2", "a-very-long-id", "ell"), ("A3", None, None)],
        "Sample_ID STRING, Short_ID STRING, River STRING",
    )
    rivers = spark.createDataFrame([("ELL",), ("ELL",), ("LAX",)], "River_short STRING")
    orphans = audits.foreign_key_orphans([("Samples.River>Rivers", samples, "River", rivers, "River_short")])
    assert [tuple(r) for r in orphans.collect()] == [("Samples.River>Rivers", "ell", 1)]
    lengths = audits.length_violations([("salmon.Samples", samples, "Sample_ID", [("Short_ID", 12)])])
    assert [tuple(r) for r in lengths.collect()] == [("salmon.Samples", "Short_ID", "A2", "a-very-long-id", 14)]
