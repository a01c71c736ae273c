"""Neighbour search and URL verdicts against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import neighbours, urls


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_neighbours_are_exact_scores_and_nearly_all_found(spark, data_root, scale):
    table = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    rows = {(r.vec_id, tuple(r.embedding or ())) for r in table.collect()}
    rows = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    hits = wanted = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:20]
        got = sorted(found[query])
        assert [rank for rank, _, _ in got] == list(range(1, len(best) + 1))
        assert np.allclose([s for _, _, s in got], [scores[ids == v][0] for _, v, _ in got])
        hits += len({int(ids[j]) for j in best} & {v for _, v, _ in got})
        wanted += len(best)
    assert hits >= 0.9 * wanted


def test_equal_vectors_tie_to_the_smaller_id(spark):
    rows = [(i, [1.0, 0.0]) for i in range(100)] + [(200, [0.5, 0.1]), (201, None), (202, [0.0, 0.0]), (203, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id").isin(3, 60, 201)).collect()
    by_query = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (3, 60, 201)}
    assert by_query == {3: [i for i in range(21) if i != 3], 60: list(range(20)), 201: []}
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 3).count() == 0


def _rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in urls.RULES:
        domain, _, start = rule.partition("/")
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(f"/{start}"):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_decide_urls(spark, data_root):
    made_up = [None, "", "x", "http://", "http://ORG", "http://a.ORG/?x", "ftp://com/de/#a", "http://xorg/", "http://é.com/fr/a://b", "http://example.org/en/19"]
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(None, u) for u in made_up], "page_id long, url string")).withColumn("host", F.lit(1))
    got = urls.judge_urls(pages).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got) == Counter(
        (r.page_id, *_rule(r.url)) for r in pages.collect()
    )
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_templates_extend_labels_to_like_paths(spark):
    # made-up host: 40 pages under /bad/ are blocked by a rule for numbers from 1, others there have none
    rows = [(i, f"http://h.com/bad/{i}") for i in range(100, 140)] + [(1, "http://h.com/bad/99"), (2, "http://h.com/good/a")]
    rows += [(i, f"http://h.com/good/{i}") for i in range(300, 340)]
    rules = (("block", "com/bad/1"), ("allow", "com/good/3"))
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow"}


@pytest.mark.parametrize("bad, good", [("a/b/c/d/bad", "a/b/c/d/good"), ("a/b/c/d/e/f/g/bad/x", "a/b/c/d/e/f/g/good/x"), ("mp3", "win10")])
def test_deep_branches_and_names_with_digits_have_their_own_verdict(spark, bad, good):
    # made-up host: a rule blocks 40 pages of one branch, another allows 40 of the other; one page in each has no rule
    rows = [(i, f"http://h.com/{bad}/{i}") for i in range(100, 140)] + [(1, f"http://h.com/{bad}/99")]
    rows += [(i, f"http://h.com/{good}/{i}") for i in range(300, 340)] + [(2, f"http://h.com/{good}/99")]
    rules = (("block", f"com/{bad}/1"), ("allow", f"com/{good}/3"))
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert {r.page_id: (r.verdict, r.template) for r in got} == {1: ("block", f"/{bad}/*"), 2: ("allow", f"/{good}/*")}
