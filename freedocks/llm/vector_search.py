"""Exact nearest vectors by inner product, with a table of distances to pivots.

The triangle inequality bounds a vector's distance to the query from below by
how much their distances to any pivot differ; with the two norms, that bounds
the inner product from above. Candidates are scored in the order of their
bounds until no bound left can reach the best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from freedocks.llm.stored import stored

#: Pivots, and queries that are searched in one pass.
PIVOTS, QUERY_BLOCK = 24, 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as floats, shorter ones filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search_batch(ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, queries: tuple, k: int, best: list[np.ndarray]) -> None:
    """Puts into ``best``, for each query, the (-score, id) rows of the k best of what it held and this batch."""
    norms = (vectors**2).sum(1)
    for at, (own, query, distances) in enumerate(zip(*queries, strict=True)):
        gap = np.abs(table - distances).max(1)
        bounds = (norms + query @ query - gap**2) / 2 * (1 + 1e-9) + 1
        bounds[ids == own] = -np.inf
        least = -best[at][k - 1, 0] if len(best[at]) >= k else -np.inf
        left = np.flatnonzero((bounds >= least) & (bounds > -np.inf))
        left = left[np.argsort(-bounds[left])]
        done, step = 0, 64
        while done < len(left) and bounds[left[done]] >= least:
            taken = left[done : done + step]
            rows = np.concatenate([best[at], np.stack([-(vectors[taken] @ query), ids[taken]], 1)])
            best[at] = rows[np.lexsort((rows[:, 1], rows[:, 0]))[:k]]
            least = -best[at][k - 1, 0] if len(best[at]) >= k else -np.inf
            done, step = done + step, 2 * step


def top_products(vectors: DataFrame, is_query, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id column and ``score``: the k best of all other vectors for each query row.

    ``vectors`` holds whole numbers as doubles; scores are exact while they stay
    below 2**53 and ids too. ``is_query`` is a condition on its columns. Ties go
    to the smaller id. Vectors that are null or hold a null or a non-finite value
    take no part; a shorter vector counts as filled with zeros; rows that share
    a query's id count as its own row. Queries are searched in blocks of
    QUERY_BLOCK, each against all rows.
    """
    schema = f"query_id long, {id_column} long, score long"
    usable = F.col(vector_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("_id"), F.col(vector_column).alias("_vector"), is_query.alias("_query"))
    width = rows.agg(F.max(F.size("_vector"))).first()[0] or 0
    first = rows.orderBy(F.xxhash64("_id"), "_id").limit(PIVOTS).select("_vector").toArrow().column(0).combine_chunks()
    pivots = matrix(first, width)

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pivot_distances(matrix(batch.column("_vector"), width), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], names=[*batch.schema.names, "_distances"])

    if not width or not len(pivots):
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    table = stored(rows.mapInArrow(add_distances, "_id long, _vector array<double>, _query boolean, _distances array<double>"), "pivot-table")
    asked = table.where("_query").select("_id", "_vector", "_distances").dropDuplicates(["_id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        columns = [part.column(c).combine_chunks() for c in part.column_names]
        shared = vectors.sparkSession.sparkContext.broadcast((columns[0].to_numpy().astype(np.float64), matrix(columns[1], width), matrix(columns[2], len(pivots))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [np.empty((0, 2)) for _ in shared.value[0]]
            for batch in batches:
                ids = batch.column("_id").to_numpy().astype(np.float64)
                search_batch(ids, matrix(batch.column("_vector"), width), matrix(batch.column("_distances"), len(pivots)), shared.value, k, best)
            if any(map(len, best)):
                found = np.concatenate(best).astype(np.int64)
                asked_ids = np.repeat(shared.value[0].astype(np.int64), [len(b) for b in best])
                yield pa.RecordBatch.from_arrays([pa.array(asked_ids), pa.array(found[:, 1]), pa.array(-found[:, 0])], names=["query_id", id_column, "score"])

        return table.select("_id", "_vector", "_distances").mapInArrow(run, schema)

    found = reduce(DataFrame.unionAll, map(search, range(blocks)))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), id_column))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
