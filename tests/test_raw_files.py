"""Raw delivered files bind by their own header and are stored whole or not at all."""

from shoal.plans import loads
from shoal.sources.raw_files import raw_files
from shoal.specs import HERRING, SALMON
from shoal.warehouse import Warehouse


def test_files_load_beside_stored_rows(spark, tmp_path):
    # made-up files: other column orders, cut lines, quoted fields, and one fault for each refusal
    herring = {
        "a síld+1.csv": 'POP_NAME;Sample_id\r\n"Vík; ""innri""\nhöfn";S1\r\nNA;S2\r\n\r\nÁlfnes\r\n',
        "b again.csv": "Sample_id;Maturity\nS2;spawning\nS9;feeding\n",
        "c unknown.csv": "Sample_id;Colour\nS3;red\n",
        "d long.csv": "Sample_id;Maturity\nS4;feeding;x\n",
        "e typed.csv": "Sample_id;Species_id_code\nS5;two\n",
    }
    for name, text in herring.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    files = raw_files(spark, str(tmp_path), "herring", "Samples")
    wh = Warehouse.in_shared_dir(spark, "test-raw-files")
    wh.create_empty("herring", HERRING.table("Samples"))
    # made-up row that an earlier delivery stored
    wh.append("herring", "Samples", spark.createDataFrame([("S9", None, 1, "Vík", None)], HERRING.table("Samples").ddl))

    stored = {(r["file_name"], r["line_no"]): r["fields"] for r in loads.load_files(wh, files).collect()}
    none = dict.fromkeys(HERRING.table("Samples").column_names)
    assert stored == {
        ("a síld+1.csv", 1): none | {"Sample_id": "S1", "Pop_name": 'Vík; "innri"\nhöfn'},
        ("a síld+1.csv", 2): none | {"Sample_id": "S2"},
        ("a síld+1.csv", 3): none | {"Pop_name": "Álfnes"},
    }
    reasons = {r["file_name"]: r["reason"] for r in wh.read("deliveries", "Refused_files").collect()}
    assert reasons == {
        "b again.csv": "key_stored", "c unknown.csv": "header", "d long.csv": "too_many_fields", "e typed.csv": "type",
    }
    assert {r["Sample_id"] for r in wh.read("herring", "Samples").collect()} == {"S9", "S1", "S2", None}


def test_undeclared_tables_and_invalid_bytes_are_refused(spark):
    # made-up files: a table name in other letter case, Latin-1 bytes in a UTF-8 dataset, no header
    rows = [("x", "salmon", "rivers", b"River_short\nA\n"), ("y", "salmon", "Rivers", b"River_short\n\xed\n"),
            ("z", "salmon", "Rivers", b"")]
    files = spark.createDataFrame(rows, "file_name string, dataset string, target string, content binary")
    wh = Warehouse.in_shared_dir(spark, "test-refused-files")
    assert loads.load_files(wh, files.selectExpr("*", "timestamp'2021-01-01' as received_at")).count() == 0
    reasons = {r["file_name"]: r["reason"] for r in wh.read("deliveries", "Refused_files").collect()}
    assert reasons == {"x": "undeclared_table", "y": "encoding", "z": "header"}
    assert not wh.exists("salmon", "rivers") and not wh.exists("salmon", SALMON.table("Rivers").name)
