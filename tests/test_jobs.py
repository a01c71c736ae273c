"""Whole jobs over the odd tables, against plain Python that reads the delivered lines one by one."""

import math
import re
from collections import Counter, defaultdict

import pytest

from shoal.plans import jobs
from shoal.sources.delivered import read_table
from shoal.specs import HERRING, SALMON
from tests import reference as ref


def lines(spark, source, table):
    return read_table(spark, source, table).toPandas().drop_duplicates(["file_name", "line_no"])


def stored(spark, source, dataset, table):
    """The delivered lines of accepted files, missing fields null."""
    spec = dataset.table(dataset.target_of(table))
    raw = lines(spark, source, table)
    reasons, _ = ref.sequential_load(raw, [list(k) for k in spec.keys], ref.typed_columns(spec), list(spec.not_null))
    return [{c: ref.norm(r[c]) for c in spec.column_names} for r in raw.to_dict("records") if reasons[r["file_name"]] is None]


def exported_herring(spark, source):
    """Sample_id to (Short_sid, Pop_name, calls) of the matrix export."""
    samples = {r["Sample_id"]: r for r in stored(spark, source, HERRING, "herring_samples") if r["Sample_id"]}
    found = {}
    for call in stored(spark, source, HERRING, "herring_calls"):
        fish = samples.get(call["Sample_id"])
        if fish and None not in (fish["Short_sid"], fish["Pop_name"], call["Marker_id"]):
            found.setdefault(call["Sample_id"], (fish["Short_sid"], fish["Pop_name"], {}))[2][call["Marker_id"]] = call["Gt"]
    return found


@pytest.mark.parametrize(
    ("dataset", "load", "quarantine"),
    [(HERRING, jobs.load_herring_dataset, jobs.herring_quarantine), (SALMON, jobs.load_salmon_dataset, jobs.salmon_quarantine)],
    ids=["herring", "salmon"],
)
def test_dataset_load_and_quarantine(spark, odd, dataset, load, quarantine):
    outcomes, faults = {}, set()
    for source, target in dataset.deliveries:
        spec, raw = dataset.table(target), lines(spark, odd, source)
        typed = ref.typed_columns(spec)
        reasons, _ = ref.sequential_load(raw, [list(k) for k in spec.keys], typed, list(spec.not_null))
        sizes = raw.groupby("file_name").size()
        outcomes |= {(target, f): (int(sizes[f]), reason is None, reason) for f, reason in reasons.items()}
        faults |= {(source, *fault) for fault in ref.line_faults(raw, spec, typed)}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in load(spark, odd).collect()} == outcomes
    rows = quarantine(spark, odd).collect()
    assert {tuple(r) for r in rows} == faults and len(rows) == len(faults)


def test_lenient_quarantine(spark, odd):
    spec = HERRING.table("Hafro_samples_info")
    faults = ref.line_faults(lines(spark, odd, "herring_catch"), spec, ref.typed_columns(spec, ref.LENIENT))
    assert {tuple(r) for r in jobs.herring_catch_quarantine_lenient(spark, odd).collect()} == faults


def test_matrix_order(spark, odd):
    fish = sorted(exported_herring(spark, odd), key=str.encode)
    assert {r["Sample_id"]: r["position"] for r in jobs.matrix_order(spark, odd).collect()} == {f: i for i, f in enumerate(fish, 1)}


def test_written_matrix_file(spark, odd):
    rows = jobs.export_herring_matrix(spark, odd).collect()
    fish = exported_herring(spark, odd)
    assert {r["Sample_id"]: (r["Short_sid"], r["Pop_name"], r["calls"]) for r in rows} == fish
    markers = sorted({m for _, _, calls in fish.values() for m in calls}, key=str.encode)
    table = [["Sample_id", "Short_sid", "Pop_name", *markers]]
    table += [[f, *fish[f][:2], *(fish[f][2].get(m) or "" for m in markers)] for f in sorted(fish, key=str.encode)]

    def field(x):
        return '"' + x.replace('"', '""') + '"' if any(c in x for c in ';"\r\n') else x

    path = f"{jobs.warehouse(spark).root}/exports/herring_matrix.csv".removeprefix("file:")
    with open(path, "rb") as file:
        assert file.read() == "".join(";".join(map(field, row)) + "\n" for row in table).encode()


def test_unvalidated_matrix(spark, odd):
    samples, cells, found = set(), defaultdict(list), {}
    for r in lines(spark, odd, "herring_samples").to_dict("records"):
        samples.add(tuple(ref.norm(r[c]) for c in ("Sample_id", "Short_sid", "Pop_name")))
    for r in lines(spark, odd, "herring_calls").to_dict("records"):
        cells[ref.norm(r["Sample_id"]), ref.norm(r["Marker_id"])].append(ref.norm(r["Gt"]))
    of_fish = defaultdict(dict)
    for (fish, marker), calls in cells.items():
        if None not in (fish, marker):
            of_fish[fish][marker] = " ".join(sorted((c for c in calls if c is not None), key=str.encode)) or None
    for fish in samples:
        if None not in fish and fish[0] in of_fish:
            found[fish] = of_fish[fish[0]]
    assert {tuple(r)[:3]: r["calls"] for r in jobs.export_unvalidated_herring_matrix(spark, odd).collect()} == found


def test_unique_and_not_null_violations(spark, odd):
    found = {}
    for table, column, key in (
        ("herring_samples", "Short_sid", "Sample_id"), ("herring_markers", "Short_mid", "Marker_id"),
        ("salmon_samples", "Short_ID", "Sample_ID"), ("salmon_rivers", "River_full_name", "River_short"),
    ):
        holders = defaultdict(set)
        for r in read_table(spark, odd, table).collect():
            if None not in (value := (ref.norm(r[column]), ref.norm(r[key]))):
                holders[value[0]].add(value[1])
        found |= {(table, column, v): len(keys) for v, keys in holders.items() if len(keys) > 1}
    assert {tuple(r)[:3]: r["keys"] for r in jobs.unique_violations(spark, odd).collect()} == found
    missing = lines(spark, odd, "salmon_calls")
    missing = missing[[ref.missing(g) for g in missing["Genotype"]]]
    rows = jobs.not_null_violations(spark, odd).collect()
    assert {(r["file_name"], r["line_no"]) for r in rows} == set(zip(missing["file_name"], missing["line_no"]))
    assert len(rows) == len(missing)


def test_fish_records(spark, odd):
    samples = [r for r in stored(spark, odd, HERRING, "herring_samples") if r["Sample_id"]]
    species = {ref.bigint(r["Species_id_code"]): r["Species_latin"] for r in stored(spark, odd, HERRING, "herring_species") if r["Species_id_code"]}
    catch = {r["Sample_id"]: r for r in stored(spark, odd, HERRING, "herring_catch")}
    specimens, typed = defaultdict(dict), defaultdict(int)
    for r in read_table(spark, odd, "herring_storage").collect():
        specimens[r["Sample_id"]][r["Specimen_id"]] = (r["Specimen_id"], r["Sample_type"], r["Box"], r["Plate_id"], r["Well"])
    for r in stored(spark, odd, HERRING, "herring_calls"):
        typed[r["Sample_id"]] += r["Marker_id"] is not None and bool(re.fullmatch("[ACGTacgt]{2}", r["Gt"] or ""))
    expected = {}
    for r in samples:
        own = catch.get(r["Sample_id"], {})
        weight = own.get("Weight") and ref.double(own["Weight"])
        kept = [s for _, s in sorted(specimens[r["Sample_id"]].items())]
        latin = species.get(r["Species_id_code"] and ref.bigint(r["Species_id_code"]))
        expected[r["Sample_id"]] = (r["Short_sid"], r["Pop_name"], r["Maturity"], latin, weight, kept, typed[r["Sample_id"]])
    rows = jobs.herring_fish_records(spark, odd).collect()
    columns = ("Short_sid", "Pop_name", "Maturity", "Species_latin", "Weight", "specimens", "genotypes")
    assert {r["Sample_id"]: tuple(r[c] for c in columns) for r in rows} == expected and len(rows) == len(expected)


def test_assignment_accuracy(spark, odd):
    fish = {r["Sample_id"]: (r["Pop_name"], (r["Maturity"] or "").lower()) for r in stored(spark, odd, HERRING, "herring_samples") if r["Sample_id"]}
    calls, letters = defaultdict(dict), defaultdict(set)
    for r in stored(spark, odd, HERRING, "herring_calls"):
        pop, season = fish.get(r["Sample_id"], (None, ""))
        if r["Marker_id"] and re.fullmatch("[ACGTacgt]{2}", r["Gt"] or "") and (season == "feeding" or season == "spawning" and pop):
            letters[r["Marker_id"]] |= set(r["Gt"].upper())
            if season == "spawning":
                calls[r["Sample_id"]][r["Marker_id"]] = r["Gt"].upper()
    counts = defaultdict(lambda: defaultdict(Counter))
    for sample, own in calls.items():
        for marker, gt in own.items():
            counts[fish[sample][0]][marker].update(gt)
    expected = Counter()
    for sample, own in calls.items():
        home, likely = fish[sample][0], {}
        for stock in counts:
            total = 0.0
            for marker, gt in own.items():
                there = counts[stock][marker] - Counter(gt) if stock == home else counts[stock][marker]
                p, q = ((there[x] + 1 / len(letters[marker])) / (sum(there.values()) + 1) for x in gt)
                total += math.log(p * q * (1 if gt[0] == gt[1] else 2))
            likely[stock] = round(total, 9)
        expected[home, min(likely, key=lambda s: (-likely[s], s.encode()))] += 1
    assert {tuple(r)[:2]: r["samples"] for r in jobs.herring_assignment_accuracy(spark, odd).collect()} == expected
