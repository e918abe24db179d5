"""Nearest neighbours by shifted Hilbert curves, completed by an exact check.

Vectors are projected to a few dimensions, shifted, and numbered along a Hilbert curve, once
for each of several random projections. Near vectors often get near numbers, so Spark
range-partitions each curve, and every query is scored against its window of the curve. The
best of all windows are merged. They give each query a score that its true neighbours must
reach, with which an exact pass over all rows, block by block, returns only what improves on them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table
from tillroll.storage import reliable_checkpoint

NEIGHBOURS = 20
QUERY_STEP = 20  # rows whose id it divides are the queries
CURVES = 6
AXES = 6
BITS = 8
WINDOW_ROWS = 1024
QUERY_BLOCK = 2048
ROW_BLOCK = 8192

_FOUND = "query_id long, vec_id long, score double"


def hilbert_numbers(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point of a grid with 2^bits cells a side along the Hilbert curve (Skilling, 2004)."""
    x = [c.astype(np.int64) for c in points.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0]) ^ swap
            x[i] = x[0] if i == 0 else x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[-1] >> level & 1, turn ^ ((1 << level) - 1), turn)
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            place = place << 1 | ((c ^ turn) >> bit & 1)
    return place


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared.

    Left out are null ids, null or zero vectors, vectors with null or non-finite parts, and
    those whose length is not the most common one. A repeated row counts once.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("embedding", lambda x: x != 0)
    good = vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL").filter(whole)
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (sizes.n if sizes else 0)).distinct()


def curve_places(vectors: DataFrame, curves: int = CURVES, seed: int = 5) -> DataFrame:
    """(curve, place, vec_id, embedding): every vector's place on each curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            m = _matrix(batch.column("embedding"))
            directions = m / np.linalg.norm(m, axis=1, keepdims=True)
            for curve in range(curves):
                rng = np.random.default_rng((seed, curve))
                axes = np.linalg.qr(rng.normal(size=(m.shape[1], min(AXES, m.shape[1]))))[0]
                # Parts of a random direction spread by one over the root of their number; cover three spreads a side.
                cells = (directions @ axes * math.sqrt(m.shape[1]) / 6 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])) * 2**BITS
                place = hilbert_numbers(np.clip(cells, 0, 2**BITS - 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(m), curve, np.int32)), pa.array(place), *batch.columns], ["curve", "place", "vec_id", "embedding"])

    return vectors.mapInArrow(run, "curve int, place long, vec_id long, embedding array<float>")


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, reach: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's k best rows that reach its score; ties go to smaller ids."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -math.inf
    if rough.shape[1] > k:
        reach = np.maximum(reach, np.partition(rough, -k, axis=1)[:, -k])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    # Matrix products round differently from place to place, so what comes near is scored again, row by row.
    slack = 1e-9 * (1 + np.abs(reach))
    for i in range(len(query_ids)):
        near = np.flatnonzero((rough[i] >= reach[i] - slack[i]) & (rough[i] > -math.inf))
        score = (rows[near] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def curve_neighbours(vectors: DataFrame, step: int = QUERY_STEP, k: int = NEIGHBOURS, curves: int = CURVES) -> DataFrame:
    """The best k of all windows around each query: query_id, vec_id, score and rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Three neighbouring windows at a time: queries of the middle one see all three.
        def windows() -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
            yield None
            for batch in batches:
                for at in range(0, len(batch), WINDOW_ROWS):
                    part = batch.slice(at, WINDOW_ROWS)
                    yield part.column("vec_id").to_numpy(), _matrix(part.column("embedding"))
            yield None

        before = middle = None
        for after in windows():
            if middle is not None:
                ids, rows = middle
                asks = ids % step == 0
                seen = [w for w in (before, middle, after) if w is not None]
                if asks.any():
                    yield _nearest(ids[asks], rows[asks], np.concatenate([w[0] for w in seen]), np.concatenate([w[1] for w in seen]), np.full(asks.sum(), -math.inf), k)
            before, middle = middle, after

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = curve_places(vectors, curves).repartitionByRange(parts, "curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")
    return _best(ordered.select("vec_id", "embedding").mapInArrow(run, _FOUND), k)


def nearest_neighbours(vectors: DataFrame, step: int = QUERY_STEP, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of largest inner product for every row whose vec_id is divisible by ``step``.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns query_id, rank
    (from 1), vec_id and score, in double precision; ties go to smaller ids. A query is not
    its own neighbour, and gets all others if there are fewer than k.
    """
    rows = reliable_checkpoint(usable(vectors))
    close = reliable_checkpoint(curve_neighbours(rows, step, k))
    reached = close.filter(F.col("rank") == k).select(F.col("query_id").alias("q"), F.col("score").alias("reach"))
    asked = rows.filter(F.col("vec_id") % step == 0)
    n_queries, n_rows = (max(1, math.ceil(df.count() / size)) for df, size in ((asked, QUERY_BLOCK), (rows, ROW_BLOCK)))

    # Every block of queries meets every block of rows once.
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.join(reached, F.col("vec_id") == F.col("q"), "left").select(block(n_queries).alias("query_block"), every(n_rows).alias("row_block"), "vec_id", "embedding", "reach")
    right = rows.select(every(n_queries).alias("query_block"), block(n_rows).alias("row_block"), F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not len(queries) or not len(others):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        reach = queries["reach"].fill_null(-math.inf).to_numpy()
        return pa.Table.from_batches([_nearest(queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), others["id"].to_numpy(), _matrix(others["vector"]), reach, k)])

    keys = ["query_block", "row_block"]
    exact = left.groupBy(*keys).cogroup(right.withColumnsRenamed({"query_block": "to_query", "row_block": "of_row"}).groupBy("to_query", "of_row")).applyInArrow(compare, _FOUND)
    return _best(close.select("query_id", "vec_id", "score").unionByName(exact), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
