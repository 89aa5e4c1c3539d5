"""Exact nearest vectors by inner product, with a table of distances to pivots.

The distance of every vector to a fixed set of pivots is computed once. For a query and a candidate, the pivot with
the largest difference of their distances gives the best lower bound of the distance between them, and so
an upper bound of their inner product. Each task looks at its candidates in the order of these bounds and stops a query
when no bound is left that reaches the lowest score it keeps. Nothing is approximated: the bounds only
save evaluations, and the pivots, chosen from a bounded sample, have no influence on the result.

Components are scaled and rounded down to integers, so scores are exact and equal on every machine. Queries go to
the tasks in blocks of ``BLOCK_BYTES``. A task returns at most ``k`` rows for each query, whatever the size of a group
of equal vectors.

Vectors that are NULL or hold a NULL, NaN or infinite component take no part, and neither do rows without ``vec_id``.
A shorter vector counts as if it ended in zeros. Rows that repeat a ``vec_id`` are candidates each with their own vector;
as a query only the first of them in array order counts. Scores beyond 64 bits wrap around.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakaudit.llm.tables import settled

SCALE = 1024
NEAREST = 10
PIVOTS = 32
#: Pivots are chosen among about this many vectors.
PIVOT_SAMPLE = 2_000
#: Query vectors that are sent to all tasks at a time.
BLOCK_BYTES = 8 << 20

_FOUND = "query_id long, vec_ids array<long>, scores array<long>"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.int64()))])


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, the components times ``scale`` as integers, of all rows that can be compared."""
    components = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), components.alias("components"), finite.alias("finite"))
    return rows.where("vec_id IS NOT NULL AND finite").select("vec_id", F.transform("components", lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - pivot) ** 2).sum(axis=1)) for pivot in pivots.astype(np.float64)], axis=1)


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each one as far as possible from those before it."""
    chosen, nearest = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, _distances(vectors, vectors[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def _pivot_table(pivots: np.ndarray):
    def measure(batches):
        for batch in batches:
            distances = _distances(_matrix(batch.column("vector"), pivots.shape[1]), pivots).astype(np.float32)
            column = pa.FixedSizeListArray.from_arrays(pa.array(distances.ravel()), len(pivots)).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), column], names=["vec_id", "vector", "distances"])

    return measure


class Candidates:
    """A batch of vectors with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors, self.by_pivot = ids, vectors, np.ascontiguousarray(distances.T)
        self.squares = (vectors.astype(np.float64) ** 2).sum(axis=1)

    def bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """For each candidate a score that it can't exceed."""
        apart = np.zeros(len(self.ids), dtype=np.float32)
        for own, to_query in zip(self.by_pivot, distances):
            np.maximum(apart, np.abs(own - to_query), out=apart)
        both = self.squares + (query.astype(np.float64) ** 2).sum()
        return (both - apart.astype(np.float64) ** 2) / 2 + 1e-6 * both + 1  # the last part covers what rounding can take away

    def search(self, query_id: int, query: np.ndarray, distances: np.ndarray, kept: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of those kept so far and the candidates, as (scores, ids), equal scores by id."""
        bounds = self.bounds(query, distances)
        bounds[self.ids == query_id] = -np.inf
        least = lambda: kept[0][-1] if len(kept[0]) == k else -np.inf
        open_ = np.flatnonzero((bounds >= least()) & (bounds > -np.inf))
        open_ = open_[np.argsort(-bounds[open_])]
        begin, step = 0, 16 * k
        while begin < len(open_) and bounds[open_[begin]] >= least():
            at = open_[begin : begin + step]
            scores, ids = np.r_[kept[0], self.vectors[at] @ query], np.r_[kept[1], self.ids[at]]
            best = np.lexsort((ids, -scores))[:k]
            kept = scores[best], ids[best]
            begin, step = begin + step, 2 * step
        return kept


def _searcher(queries, k: int):
    def search(batches):
        ids, vectors, distances = queries.value
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        kept = [nothing] * len(ids)
        for batch in batches:
            own = _matrix(batch.column("vector"), vectors.shape[1])
            # float64 products are faster, and exact as long as no sum can exceed 53 bits
            fits = float(np.abs(own).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * own.shape[1] < 2**53
            number = np.float64 if fits else np.int64
            batch_vectors = Candidates(batch.column("vec_id").to_numpy(), own.astype(number), batch.column("distances").flatten().to_numpy().reshape(len(own), -1))
            for i, (query_id, vector) in enumerate(zip(ids.tolist(), vectors.astype(number))):
                scores, found = batch_vectors.search(query_id, vector, distances[i], kept[i], k)
                kept[i] = scores.astype(np.int64), found
        rows = [{"query_id": q, "vec_ids": found, "scores": scores} for q, (scores, found) in zip(ids.tolist(), kept) if len(found)]
        for i in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[i : i + 10_000], schema=_FOUND_ARROW)

    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = NEAREST, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` other vectors with the highest inner product for each query.

    ``is_query`` tells which rows, by ``vec_id``, are queries. Equal scores rank by ``vec_id``.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, scale)
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not size["rows"]:
        return none
    width = max(1, size["width"])
    to_matrix = lambda rows: _matrix(pa.array([r["vector"] for r in rows], pa.list_(pa.int64())), width)
    sample = vectors.sample(min(1.0, PIVOT_SAMPLE / size["rows"]), seed=3).limit(2 * PIVOT_SAMPLE).collect() or vectors.limit(1).collect()
    pivots = choose_pivots(to_matrix(sample))
    table = settled(vectors.mapInArrow(_pivot_table(pivots), "vec_id long, vector array<long>, distances array<float>"), "pivot-table")

    queries = settled(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = -(-queries.count() * 8 * (width + len(pivots)) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        if rows:
            own = to_matrix(rows)
            sent = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in rows]), own, _distances(own, pivots).astype(np.float32)))
            part = table.mapInArrow(_searcher(sent, k), _FOUND)
            found = part if found is None else found.unionAll(part)
    if found is None:
        return none
    each = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("one")).select("query_id", F.col("one.vec_ids").alias("vec_id"), F.col("one.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return each.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all embeddings of a folder."""
    embeddings = spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(embeddings, F.pmod("vec_id", F.lit(100)) == 0)
