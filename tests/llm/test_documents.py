"""Operators on documents against brute force, exact round trips and held-out labels."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import grammar, mixing, packing, quality, sharding, simhash, token_counts, toxicity
from shoal.llm.tokens import END_ID, encoder, tokenizer_file

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.01"])
def docs(request, spark, odd_docs, data_root):
    return odd_docs if request.param == "made up" else spark.read.parquet(f"{data_root}/{request.param}/documents.parquet")


def _ids(docs):
    enc = encoder(tokenizer_file(BPE))
    return Counter((r.doc_id, enc.encode(r.text or "") + END_ID) for r in docs.select("doc_id", "text").collect())


def test_every_token_lies_once_in_a_full_window(docs):
    pieces = packing.pack_documents(docs, tokenizer_file(BPE)).collect()
    assert sum(p.length for p in pieces) == sum(n * len(b) // 4 for (_, b), n in _ids(docs).items())
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length, p.window))
    short = 0
    for seats in by_sequence.values():
        seats.sort()
        assert [o for o, _, _ in seats] == [sum(n for _, n, _ in seats[:i]) for i in range(len(seats))]
        short += sum(n for _, n, _ in seats) != seats[0][2]
    assert short <= docs.rdd.getNumPartitions()
    wanted = _ids(docs)
    once = {d for d, n in Counter(d for d, _ in wanted.elements()).items() if n == 1}
    parts = defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, bytes(p.ids)))
    assert all(b"".join(x for _, x in sorted(parts[d])) == ids for d, ids in wanted if d in once)


def test_token_files_give_back_all_ids(spark, docs, tmp_path):
    grammar.write_token_files(docs, tokenizer_file(BPE), str(tmp_path / "files"))
    rows = grammar.read_token_files(spark, str(tmp_path / "files")).collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == _ids(docs)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)


def test_blocks_decode_from_any_position():
    for first_rule in (50, 70_000):
        ids = (np.random.default_rng(1).integers(0, 7, 20_000) + first_rule - 7).astype("<u4")
        rules, symbols = grammar.compress(ids, first_rule)
        lengths = grammar.expansion_lengths(rules, first_rule).astype("<u4")
        width = "<u2" if first_rule < 65_536 else "<u4"
        block = grammar.Block(first_rule, rules.astype("<u4").tobytes(), lengths.tobytes(), symbols.astype(width).tobytes())
        assert len(symbols) < len(ids) / 2
        for a, b in ((0, 20_000), (777, 778), (5, 5), (19_000, 20_000)):
            assert block.ids(a, b) == ids[a:b].tobytes()


def test_token_counts_equal_the_library(docs):
    library = token_counts.token_counter(tokenizer_file(PIECES)).library
    got = token_counts.count_tokens(docs, tokenizer_file(PIECES)).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want


def _facts(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    counts = Counter(windows)
    covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_facts_equal_brute_force(docs):
    facts = quality.text_facts(docs)
    rows = quality.judge(facts, facts).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in rows) == Counter((r.doc_id, *_facts(r.text)) for r in docs.collect())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_quality_rules_part_labelled_documents_of_every_length(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    facts = quality.materialize(quality.text_facts(docs).drop("text"))
    rows = quality.judge(facts, facts).where("not base_failed").join(labels, "doc_id").collect()
    for least, most in ((100, 199), (200, 10**9)):
        some = [r for r in rows if least <= r.n_words <= most]
        good, bad = ([r.kept for r in some if r.quality == q] for q in (1, 0))
        assert np.mean(good) > 0.99 and np.mean(bad) < 0.1


def test_near_duplicate_components_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    labels = np.arange(len(rows))
    while True:
        lower = np.array([labels[n].min() for n in near])
        if (lower == labels).all():
            break
        labels = lower
    smallest = {}
    for row, label in zip(rows, labels):
        if row.doc_id is not None:
            smallest[label] = min(row.doc_id, smallest.get(label, row.doc_id))
    assert [r.component_id for r in rows] == [smallest.get(x) for x in labels]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(labels))


def test_shards_keep_equal_texts_together_and_slots_whole(docs):
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text") + 16, F.lit(16)).alias("size"), F.xxhash64("text").alias("h"))
    rows = sharding.assign_shards(sized, F.col("size"), F.col("h"), shards=5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.h].add(r.shard)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_smallest_capacity_is_found():
    sizes = np.array([4, 1, 1, 5, 2, 2, 3])
    shard = sharding.minimax_shards(sizes, 3)
    assert max(np.bincount(shard, sizes)) == 7 and (np.diff(shard) >= 0).all()
    assert np.bincount(sharding.minimax_shards(np.array([1, 90, 1, 4, 4]), 3), [1, 90, 1, 4, 4]).max() == 90


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    sizes = Counter()
    taken = Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert len(rows) == docs.count()
    for source, target in {(r.source, r.target) for r in rows}:
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 2 + 0.01 * target
    assert mixing.mixture(docs).columns == docs.columns


def test_small_sources_give_their_targets(spark):
    # made-up sources: one of 20,000 words, 30 of 10 words in one document each
    rows = [(i, "word " * 100, "a") for i in range(200)] + [(1000 + i, "few " * 10, f"b{i:02}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, targets = Counter(), {}
    for r in mixing.mix_sources(docs, share=0.5, slots=64).collect():
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert (r.slot is None) == (r.taken == 0)
    assert len(targets) == 31 and all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    uses = mixing.mix_sources(docs, share=0.001, slots=64, per_use=True).collect()
    assert {r.source for r in uses} == set(targets) and all(r.slot is not None for r in uses)


def test_excess_targets_are_shared_anew():
    assert mixing.target_sizes([10, 100, 100], [3, 1, 2], 150).round(6).tolist() == [20, 43.333333, 86.666667]


def test_toxicity_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.with_scores(docs, labels).join(labels, "doc_id").where(toxicity.fold() == 0).collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    assert len(rows) > 500 and np.mean(right) > 0.95
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)


def test_rare_toxic_words_count_in_a_large_corpus(spark):
    # made-up texts: "zzyzx" stands for a toxic word, in 10 labelled texts beside 40 million ordinary letters
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.expr("repeat('plain words here ', 50000)").alias("text"))
    rare = spark.range(50, 60).select(F.col("id").alias("doc_id"), F.lit("plain zzyzx words").alias("text"))
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") >= 50).cast("int").alias("toxic"))
    rows = toxicity.with_scores(docs.union(rare), labels).select("doc_id", "score").collect()
    assert all((r.score > 0.5) == (r.doc_id >= 50) for r in rows)


def test_toxicity_of_odd_rows(odd_docs, spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(1, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    rows = toxicity.with_scores(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in toxicity.with_scores(odd_docs, labels.limit(0)).collect()} == {0.0}


def test_empty_tables_give_no_rows(odd_docs):
    none = odd_docs.limit(0)
    made = [
        packing.pack_documents(none, tokenizer_file(BPE)), token_counts.count_tokens(none, tokenizer_file(PIECES)),
        quality.keep_good_documents(none), simhash.near_duplicates(none), simhash.drop_near_duplicates(none),
        mixing.mix_sources(none), mixing.mixture(none),
    ]
    assert [m.count() for m in made] == [0] * len(made)
    sized = none.select("doc_id", F.lit(1).alias("size"), F.xxhash64("text").alias("h"))
    assert sharding.assign_shards(sized, F.col("size"), F.col("h")).count() == 0
