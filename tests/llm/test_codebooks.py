import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm.codebooks import Boxes, compress_vectors, embedding_codes, levels_below, nearest_entries, tree_order


def plain_codes(rows):
    """Codes by comparing every part with every entry, from (vec_id, embedding, label) rows."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max(len(r[1]) for r in kept) // 4)
    parts = np.zeros((len(kept), 4 * width), np.int64)
    for i, r in enumerate(kept):
        parts[i, : len(r[1])] = [np.floor(1024 * float(x)) for x in r[1]]
    parts = parts.reshape(len(kept), 4, width)
    books = parts[:256].copy()

    def assign():
        distances = np.stack([((parts[:, p, None] - books[None, :, p]) ** 2).sum(2) for p in range(4)], 1)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(4):
        codes, _ = assign()
        for p in range(4):
            for e in range(len(books)):
                if (own := parts[codes[:, p] == e, p]).size:
                    books[e, p] = own.sum(0) // len(own)
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    total = {}
    for r, e in zip(kept, errors.tolist()):
        total[r[2]] = total.get(r[2], 0) + e
    return sorted(
        ((r[0], "".join(f"{c:02x}" for c in row), e, total[r[2]], digest) for r, row, e in zip(kept, codes.tolist(), errors.tolist())),
        key=str,
    )


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_codes_equal_those_of_plain_rounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_codes(spark, path).collect()), key=str) == plain_codes(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, 0.25, -0.5, 0.1, 0.3], "a"), (1, [0.5, 0.25, -0.5, 0.1, 0.3], "a"), (2, [0.1], None), (None, [0.2, 0.2], None),
        (3, None, "a"), (4, [0.1, None], "b"), (5, [nan, 0.1], "b"), (6, [inf], "b"), (7, [], "c"), (8, [-0.0001, 0.5, 0.5, 0.5, 400.0], "c"),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumn("code", F.lit(1))
    assert sorted(map(tuple, compress_vectors(vectors.repartition(1)).collect()), key=str) == plain_codes(rows)
    assert compress_vectors(vectors.where("vec_id = 3")).count() == 0


def test_boxes_assign_clustered_parts_whole():
    """Tight clusters are mostly assigned by whole boxes, with the same entries, sums and counts."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (60, 8))
    points = centres[rng.integers(0, 60, 20_000)] + rng.integers(-3, 4, (20_000, 8))
    entries = np.concatenate((centres, centres[:5], rng.integers(-500, 500, (35, 8))))
    depth = levels_below(len(points), 64)
    tree = Boxes(points[tree_order(points, depth)], depth)
    codes, sums, counts = nearest_entries(tree, entries)
    expected = ((tree.points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
    assert (codes == expected).all()
    assert (counts == np.bincount(expected, minlength=len(entries))).all()
    assert all((sums[e] == tree.points[expected == e].sum(0)).all() for e in range(len(entries)))
