"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are spread over lists around centroids. A query probes its nearest lists
and scans each in blocks of rotated dimensions: after every block the distance so
far estimates the whole distance, and candidates that a hypothesis test puts
beyond the nearest ones in a sample of all vectors are abandoned. Survivors are scored exactly, in
double precision, on the original vectors.

One more coordinate makes all vectors equally long, so the largest inner product is
the smallest Euclidean distance. The number of probed lists is measured: a bounded
sample of queries is searched by brute force, and as many lists are probed as held
the wanted share of its true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.session import materialize

NEIGHBOURS = 20
#: Lists grow with the square root of the vectors up to a bound; centroids are fitted on so many vectors a list.
MOST_LISTS, SAMPLE_PER_LIST, FIT_ROUNDS = 4_096, 32, 8
#: Queries searched by brute force to set the number of probed lists, and the recall they must reach.
PROBE_SAMPLE, RECALL = 200, 0.97
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 256
DIMENSIONS_AT_ONCE = 16
#: Share of open pairs above which whole blocks are computed.
MANY_OPEN = 0.05
#: Strictness of the test: larger keeps more candidates.
EPSILON = 2.1
SEED = 7


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Index:
    """Centroids and rotation in the space where inner products are distances."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        draw = np.random.default_rng(SEED)
        self.longest = longest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(draw.standard_normal((size, size)))[0].astype(np.float32)
        self.sample = points = self.rotated(sample, query=False)
        self.centroids = points[draw.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(FIT_ROUNDS):
            nearest = self.nearest(points)
            counts = np.bincount(nearest, minlength=len(self.centroids))
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, points)
            means = sums / np.maximum(counts, 1)[:, None].astype(np.float32)
            self.centroids = np.where(counts[:, None], means, self.centroids)
        self.sample_lists = self.nearest(points)

    def rotated(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        x = vectors.astype(np.float32)
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - (x.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack((x, rest)).astype(np.float32) @ self.rotation

    def limits(self, queries: np.ndarray, probed: np.ndarray, keep: int) -> np.ndarray:
        """Each query's ``keep``-th nearest distance to the sample in its probed lists (queries x lists)."""
        if len(self.sample) < keep:
            return np.full(len(queries), np.inf)
        found = []
        for i in range(0, len(queries), 256):
            away = _distances(queries[i : i + 256], self.sample)
            away[~probed[i : i + 256][:, self.sample_lists]] = np.inf
            found.append(np.partition(away, keep - 1, axis=1)[:, keep - 1])
        return np.concatenate(found)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances to the centroids, short of each point's own constant."""
        return (self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Each point's list; distances are held for a block of points at a time."""
        blocks = range(0, len(points), BLOCK_VECTORS)
        found = [self.distances(points[i : i + BLOCK_VECTORS]).argmin(axis=1).astype(np.int32) for i in blocks]
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int32)


def _distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs."""
    return (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * queries @ points.T


def scan(queries: np.ndarray, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, point row) that may be within each query's limit (a squared distance).

    The test after d of D dimensions abandons a pair if its distance so far, scaled by
    D / d, exceeds the limit by a margin that shrinks with d. Dimensions are added for
    whole blocks while many pairs are open, then for the open pairs alone.
    """
    size, done = queries.shape[1], 0
    so_far, near = np.zeros((len(queries), len(points)), dtype=np.float32), np.ones((len(queries), len(points)), dtype=bool)

    def bounds(done: int) -> np.ndarray:
        slack = (1 + EPSILON / np.sqrt(done)) ** 2 * done / size if done < size else 1 + 1e-4
        return limits * slack + 1e-5

    while done < size and np.count_nonzero(near) > MANY_OPEN * near.size:
        more = slice(done, done + DIMENSIONS_AT_ONCE)
        so_far += _distances(queries[:, more], points[:, more])
        done = min(more.stop, size)
        near &= so_far <= bounds(done)[:, None]
    query, row = np.nonzero(near)
    so_far = so_far[query, row]
    while done < size:
        more = slice(done, done + DIMENSIONS_AT_ONCE)
        so_far = so_far + ((points[row, more] - queries[query, more]) ** 2).sum(axis=1)
        done = min(more.stop, size)
        open_ = so_far <= bounds(done)[query]
        query, row, so_far = query[open_], row[open_], so_far[open_]
    return query, row


def nearest_rows(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], keep: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, inner product) of the ``keep`` best scanned pairs of each query, scored in double precision."""
    query, row = pairs
    scores = (vectors[row].astype(np.float64) * queries[query].astype(np.float64)).sum(axis=1)
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < keep
    return query[best], ids[row[best]], scores[best]


def _usable(vector: str) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, size: int, columns: list[str], name: str) -> DataFrame:
    """Rows of each list gathered into blocks of about ``size``; columns become arrays."""
    # one row for each list, of which there are at most MOST_LISTS
    parts = rows.groupBy("list").agg(F.ceil(F.count("*") / size).alias("_parts"))
    dealt = rows.join(F.broadcast(parts), "list").withColumn("_part", F.pmod(F.xxhash64("first_id"), "_parts"))
    packed = dealt.groupBy("list", "_part").agg(F.collect_list(F.struct(*columns)).alias("_rows"))
    return packed.select("list", *[F.col(f"_rows.{c}").alias(f"{name}_{c}") for c in columns])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` largest inner products found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``. Every vector but the query's own is a candidate; equal scores go to
    the smaller id. Vectors that are null, zero or hold a null or non-finite
    component, rows without an id and vectors of another than the most common length
    take no part; a repeated row counts once. Fewer candidates give fewer rows.

    Equal vectors are searched once. Only their k + 1 smallest ids can be answers, so
    a vector that fills a third of the table is no larger than any other.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(_usable("embedding") & F.col("vec_id").isNotNull())
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths["n"]).distinct()
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = materialize(
        usable.withColumn("_copy", copy).where(F.col("_copy") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0]),
        "distinct-vectors",
    )
    length = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    facts = distinct.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    lists = max(1, min(MOST_LISTS, int(facts["n"] ** 0.5)))
    drawn = distinct.orderBy(F.xxhash64("first_id")).limit(lists * SAMPLE_PER_LIST).select("embedding").collect()
    index = spark.sparkContext.broadcast(Index(np.array([r[0] for r in drawn]), facts["longest"], lists))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = index.value.rotated(_matrix(batch.column("embedding")), query=False)
            yield batch.append_column("list", pa.array(index.value.nearest(points)))

    kind = distinct.schema["embedding"].dataType.simpleString()
    listed = distinct.mapInArrow(assign, f"embedding {kind}, ids array<long>, first_id long, list int")
    listed = materialize(listed, "listed-vectors")
    asked = materialize(usable.where(queries), "query-vectors")
    searched = asked.groupBy("embedding").agg(F.min("vec_id").alias("first_id"))
    probes = _probes(listed, searched, index, k)

    # one row for each list
    sizes = np.zeros(len(index.value.centroids), dtype=np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    enough = 2 * (k + 1)  # the test may abandon a near one, so twice the answers stay within each limit

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = index.value.rotated(_matrix(batch.column("embedding")), query=True)
            order = np.argsort(index.value.distances(points), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = (np.arange(order.shape[1]) < probes) | (before < enough)
            probed = np.zeros(order.shape, dtype=bool)
            np.put_along_axis(probed, order, wanted, axis=1)
            limited = batch.append_column("limit", pa.array(index.value.limits(points, probed, enough).astype(float)))
            for j in range(order.shape[1]):
                if probed[:, j].any():
                    some = limited.filter(pa.array(probed[:, j]))
                    yield some.append_column("list", pa.array(np.full(some.num_rows, j, dtype=np.int32)))

    probing = searched.mapInArrow(probe, f"embedding {kind}, first_id long, limit double, list int")
    pairs = _blocks(listed, BLOCK_VECTORS, ["first_id", "embedding"], "v").join(
        _blocks(probing, BLOCK_QUERIES, ["first_id", "embedding", "limit"], "q"), "list"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vector_ids, vectors_, query_ids, queries_, limits = (batch.column(c)[i].values for c in range(5))
                originals, asked_ = _matrix(vectors_), _matrix(queries_)
                turned = index.value.rotated(asked_, query=True), index.value.rotated(originals, query=False)
                near = scan(*turned, limits.to_numpy())
                query, ids, scores = nearest_rows(asked_, originals, vector_ids.to_numpy(), near, k + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids.to_numpy()[query]), pa.array(ids), pa.array(scores)],
                    names=["query", "first_id", "score"],
                )

    pairs = pairs.select("v_first_id", "v_embedding", "q_first_id", "q_embedding", "q_limit")
    found = pairs.mapInArrow(search, "query long, first_id long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))
    answers = (
        found.withColumn("_nth", best).where(F.col("_nth") <= k + 1)
        .join(listed.select("first_id", "ids"), "first_id")
        .groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    )
    pairs_of = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct((-f["score"]).alias("s"), i.alias("i")))))
    answers = answers.select("query", F.slice(F.array_sort(pairs_of), 1, k + 1).alias("near"))
    answered = searched.join(answers, searched["first_id"] == answers["query"]).select("embedding", "near")
    others = F.slice(F.filter("near", lambda n: n["i"] != F.col("vec_id")), 1, k)
    return (
        asked.join(answered, "embedding").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("p", "n"))
        .select("query_id", (F.col("p") + 1).alias("rank"), F.col("n.i").alias("vec_id"), (-F.col("n.s")).alias("score"))
    )


def _probes(listed: DataFrame, searched: DataFrame, index, k: int) -> int:
    """Lists to probe: the true neighbours of sampled queries lie in so many of their nearest lists."""
    drawn = searched.orderBy(F.xxhash64("first_id")).limit(PROBE_SAMPLE).select("embedding").collect()
    if not drawn:
        return 1
    sample = np.array([r[0] for r in drawn], dtype=np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.argsort(np.argsort(index.value.distances(index.value.rotated(sample, query=True)), axis=1), axis=1)
        for batch in batches:
            scores = sample @ _matrix(batch.column(0)).astype(np.float32).T
            top = np.argsort(-scores, axis=1)[:, : k + 1]
            query = np.repeat(np.arange(len(sample)), top.shape[1])
            place = places[query, batch.column(1).to_numpy()[top.ravel()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(scores[query, top.ravel()].astype(float)), pa.array(place)],
                names=["query", "score", "place"],
            )

    near = listed.select("embedding", "list").mapInArrow(run, "query long, score double, place long")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place"))
    true = near.withColumn("_nth", nth).where(F.col("_nth") <= k + 1)
    return 1 + int(true.agg(F.percentile("place", F.lit(RECALL))).first()[0])


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
