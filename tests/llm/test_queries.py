"""The published queries over the odd tables: columns, and a row for every input row."""

import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoal.llm import grammar, mixing, neighbours, packing, quality, sharding, simhash, toxicity, urls
from shoal.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def packed_ids(texts):
    """Ids of each text by the library, with the end id, as little-endian 32-bit integers."""
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return {i: array("I", [*library.encode(t, add_special_tokens=False).ids, 0]).tobytes() for i, t in texts.items()}


def test_packed_pieces(spark, odd, packed_ids):
    rows = packing.packed_pieces(spark, odd).collect()
    for r in rows:
        piece = packed_ids[r["doc_id"]][4 * r["start"] : 4 * (r["start"] + r["length"])]
        assert (zlib.crc32(piece), len(packed_ids[r["doc_id"]]) // 4) == (r["ids_crc32"], r["doc_tokens"])
    assert sum(r["length"] for r in rows) == sum(map(len, packed_ids.values())) // 4


def test_stored_token_ids(spark, odd, packed_ids):
    start, expected = 0, {}
    for i in sorted(packed_ids):
        expected[i] = (start, len(packed_ids[i]) // 4, zlib.crc32(packed_ids[i]))
        start += expected[i][1]
    assert {r["doc_id"]: tuple(r)[1:] for r in grammar.stored_token_ids(spark, odd).collect()} == expected


def test_sharded_documents(spark, odd, texts):
    rows = sharding.sharded_documents(spark, odd).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    sizes, largest = [sum(r["size"] for r in own) for own in shards.values()], max(r["size"] for r in rows)
    assert len(shards) == 40 and max(sizes) - min(sizes) <= 2 * largest


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (quality.document_quality, "documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
        (simhash.document_fingerprints, "documents", "doc_id fingerprint component_id"),
        (urls.page_verdicts, "pages", "page_id host path rule verdict"),
        (mixing.mixed_documents, "documents", "doc_id size source_size target taken"),
        (toxicity.document_toxicity, "documents", "doc_id held_out score predicted"),
    ],
)
def test_every_row_has_a_result(spark, odd, query, table, columns):
    found, key = query(spark, odd), columns.split()[0]
    assert found.columns[: len(columns.split())] == columns.split()
    ids = sorted(r[key] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(key).collect())
    assert sorted(r[key] for r in found.select(key).collect()) == ids


def test_neighbours_of_every_query(spark, odd):
    rows = neighbours.embedding_neighbours(spark, odd).collect()
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null")
    assert {r["query_id"] for r in rows} <= {r["vec_id"] for r in vectors.where("vec_id % 20 = 0").collect()}
    assert all(sorted(r["rank"] for r in rows if r["query_id"] == q) == list(range(1, 21)) for q in {r["query_id"] for r in rows})


def test_pipeline_keeps_its_decisions(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.count() and {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= kept


def test_input_columns_with_the_names_of_results(spark):
    # made-up rows whose extra columns have names that the operators use
    pages = spark.createDataFrame([(1, "http://a.org/x/1", "t", "h")], "page_id long, url string, template string, host string")
    assert urls.judge_urls(pages).first()["host"] == "a.org"
    rows = spark.createDataFrame([(i, 7, 8) for i in range(20)], "doc_id long, shard int, slot int")
    placed = sharding.assign_shards(rows, F.lit(1), F.xxhash64("doc_id"), shards=2)
    assert placed.columns == ["doc_id", "shard", "slot"] and {r["shard"] for r in placed.collect()} == {0, 1}
    docs = spark.createDataFrame([(1, "some text", 5, 6), (2, "some text", 5, 6)], "doc_id long, text string, _nth int, _toxicity int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()] == [(1, "some text", 5, 6)]
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic_documents(docs, labels).columns == docs.columns
