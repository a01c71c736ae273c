import os
import zlib

from pyspark.sql import functions as F

from shoal.llm.trusted import document_scores, score_documents


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = document_scores(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)
    held = [r for r in rows if r["held_out"]]
    good, bad = ([r for r in held if r["quality"] == q] for q in (1, 0))
    assert sum(r["predicted"] for r in good) >= 0.99 * len(good)
    assert sum(r["predicted"] for r in bad) <= 0.05 * len(bad)
    ordered = sum(g["score"] > b["score"] for g in good for b in bad)
    assert ordered >= 0.995 * len(good) * len(bad)


def test_labels_of_bad_documents_and_of_the_held_out_fold_are_not_used(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    some = labels.where((fold != 0) & (F.col("quality") == 1))
    with_all, without = ({r["doc_id"]: round(r["score"], 6) for r in score_documents(docs, x).collect()} for x in (labels, some))
    assert with_all == without


def test_odd_documents_have_scores(spark, odd_docs):
    labels = spark.createDataFrame([(i, 1) for i in range(12)] + [(12, None), (None, 1)], "doc_id long, quality int")
    rows = score_documents(odd_docs.withColumn("features", F.lit(1)), labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in score_documents(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(odd_docs.limit(0), labels).count() == 0
