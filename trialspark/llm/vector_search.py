"""Approximate nearest neighbours by an inverted multi-index.

Both halves of the vectors are quantised separately, so every vector falls into a cell named by two
centroids. A query visits cells in the order of the summed distance of its halves to the two
centroids, taken from a heap, until the visited cells hold enough vectors; these are reranked by
their exact distance. The cells of one first centroid form a shelf; vectors and queries meet by
shelf. All vectors are indexed; only the centroids come from a bounded sample.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.storage import stored

#: Centroids per half, fitted on at most SAMPLE_ROWS vectors.
CENTROIDS = 64
SAMPLE_ROWS = 10_000
#: A query visits cells until they hold this share of all vectors, and at least MIN_CANDIDATES. Vectors
#: that spread evenly in all directions need a large share; clustered ones do with a few hundredths.
SHARE = 0.45
MIN_CANDIDATES = 4_000
#: Vectors and queries in one packed block, on average.
PACK_ROWS = 1_024
PACK_QUERIES = 128


def _fit_centroids(rows: np.ndarray, k: int, steps: int = 25) -> np.ndarray:
    """k-means from well spread rows, always the same for the same rows."""
    centroids, gap = rows[:1], None
    while len(centroids) < min(k, len(rows)):
        new = ((rows - centroids[-1]) ** 2).sum(1)
        gap = new if gap is None else np.minimum(gap, new)
        centroids = np.vstack([centroids, rows[np.argmax(gap * np.random.default_rng(len(centroids)).random(len(rows)))]])
    for _ in range(steps):
        nearest = _distances(rows, centroids).argmin(1)
        for i in range(len(centroids)):
            if (own := nearest == i).any():
                centroids[i] = rows[own].mean(0)
    return centroids


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``; good enough for choosing cells."""
    return (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Non-empty cells by growing ``first[i] + second[j]`` until they hold ``enough`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if count := counts[a[i], b[j]]:
            cells.append(int(a[i]) * len(b) + int(b[j]))
            held += count
        # each pair is reached from one neighbour only, so it enters the heap once
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def _packs(rows: DataFrame, size: int, extra: str) -> DataFrame:
    """Gathers the rows of each shelf in packs of about ``size`` rows: ``shelf, ids, vectors, extra``."""
    counts = rows.groupBy("shelf").agg(F.ceil(F.count("*") / size).alias("packs"))
    return (
        rows.join(counts, "shelf")
        .groupBy("shelf", F.pmod(F.xxhash64("id", "vector"), "packs").alias("pack"))
        .agg(F.collect_list(F.struct("id", "vector", extra)).alias("rows"))
        .select("shelf", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"), F.col(f"rows.{extra}").alias(extra))
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    centroids: int = CENTROIDS,
    share: float = SHARE,
    min_candidates: int = MIN_CANDIDATES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on the rows of ``vectors``. ``score`` is the Euclidean distance in double
    precision; ties go to the smaller id. Vectors that are null, zero, of another length than most or
    with null or non-finite components take no part. Equal vectors are candidates of their own.
    Repeated ids: a query excludes all rows with its id. With at most ``min_candidates`` vectors
    the result is exact.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("query")
    ).where(
        "id is not null and size(vector) > 1 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    width = widths["width"]
    usable = usable.where(F.size("vector") == width)
    sample = np.array(usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks().flatten())
    sample = sample.reshape(-1, width)
    half = width // 2
    books = spark.sparkContext.broadcast([_fit_centroids(part, centroids) for part in (sample[:, :half], sample[:, half:])])

    def assign(batches):
        one, two = books.value
        for batch in batches:
            rows = _matrix(batch.column(1))
            cells = [pa.array(_distances(x, y).argmin(1)) for x, y in ((rows[:, :half], one), (rows[:, half:], two))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *cells], ["id", "vector", "query", "shelf", "place"])

    indexed = stored(usable.mapInArrow(assign, "id long, vector array<double>, query boolean, shelf long, place long"), "vector_cells")
    counts = np.zeros(tuple(len(book) for book in books.value), np.int64)
    for shelf, place, count in indexed.groupBy("shelf", "place").count().collect():
        counts[shelf, place] = count
    enough = max(int(share * counts.sum()), min_candidates) + 1

    def visit(batches):
        one, two = books.value
        for batch in batches:
            rows = _matrix(batch.column(1))
            of, shelves, places = [], [], []
            for i, near in enumerate(zip(_distances(rows[:, :half], one), _distances(rows[:, half:], two))):
                visited = np.zeros(counts.shape, bool)
                visited.flat[visited_cells(*near, counts, enough)] = True
                for shelf in np.flatnonzero(visited.any(1)):
                    of.append(i)
                    shelves.append(shelf)
                    places.append(visited[shelf].tobytes())
            at = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(shelves, pa.int64()), pa.array(places, pa.binary())],
                ["id", "vector", "shelf", "visited"],
            )

    queries = indexed.where("query").select("id", "vector").mapInArrow(visit, "id long, vector array<double>, shelf long, visited binary")
    entries = _packs(indexed, PACK_ROWS, "place")
    tiles = _packs(queries, PACK_QUERIES, "visited").toDF("shelf", "query_ids", "query_vectors", "visited").join(entries, "shelf").drop("shelf")

    def rerank(batches):
        for batch in batches:
            out = []
            for query_ids, query_vectors, visited, ids, rows, place in zip(*batch.columns):
                ids, rows, place = (x.values.to_numpy(zero_copy_only=False) for x in (ids, rows, place))
                rows = rows.reshape(-1, width)
                query_vectors = query_vectors.values.to_numpy(zero_copy_only=False).reshape(-1, width)
                for query, vector, places in zip(query_ids.as_py(), query_vectors, visited.as_py()):
                    near = np.flatnonzero(np.frombuffer(places, bool)[place] & (ids != query))
                    score = np.sqrt(((rows[near] - vector) ** 2).sum(1))
                    best = _best(score, ids[near], k)
                    out.append((np.full(len(best), query), ids[near][best], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    found = tiles.mapInArrow(rerank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties by id."""
    near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1]) if len(score) > k else np.arange(len(score))
    return near[np.lexsort((ids[near], score[near]))][:k]
