"""Whitening of vectors that repeat: every distinct vector is fitted and whitened once.

Identical vectors are grouped first. Their covariance is a product of the
centred distinct vectors, each weighted by one or by how often it occurs. A
distinct vector is projected on the covariance's eigenvectors once, and all its
rows get the result by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freedocks.llm.stored import stored
from freedocks.llm.vector_search import matrix

#: Eigenvalues below this share of their sum are rounding errors, and their components are left out.
LEAST_SHARE = 1e-12


def whole_matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equally long lists as whole numbers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(table: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(batch)``, an array of fixed size, over all batches of ``table``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    cells = table.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum(exact).alias("value"))
    return np.array([int(r["value"]) if kind == "long" else r["value"] for r in sorted(cells.collect())], object if kind == "long" else float)


def whiten(vectors: DataFrame, components: int = 16, by_count: bool = False, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Each row's id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` holds whole numbers in lists of one length. ``n`` is the summed
    weight of the distinct vectors: one each, or with ``by_count`` their rows.
    ``deviation`` is the squared distance to their mean, times ``n`` squared, which
    is a whole number; null if it exceeds 64 bits. ``whitened`` has an entry per
    component, largest variance first, and ``explained`` the share of the variance
    of each. ``identity_error`` tells how far the covariance of the results is from
    the identity. There are at most ``components`` entries, and fewer where the
    vectors vary in fewer directions: none if all are equal. Null vectors and those
    that hold nulls or are empty are left out; repeated rows stay.
    """
    held = vectors.where(F.size(vector_column) > 0).where(F.forall(vector_column, lambda x: x.isNotNull()))
    # Two hashes of 64 bits stand for a vector when rows find their result again.
    vector = F.col(vector_column).cast("array<long>")
    rows = held.select(F.col(id_column).alias("_id"), vector.alias("_vector"))
    rows = rows.select("_id", "_vector", F.xxhash64("_vector").alias("_one"), F.xxhash64(F.lit("second"), "_vector").alias("_two"))
    distinct = stored(rows.groupBy("_one", "_two", "_vector").agg((F.count("*") if by_count else F.lit(1)).cast("long").alias("_weight")), "distinct-vectors")

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = whole_matrix(batch.column("_vector")), batch.column("_weight").to_numpy()
        return np.append(weight @ x, weight.sum())

    schema = f"{vectors.select(F.col(id_column).alias('_')).schema['_'].dataType.simpleString()}"
    totals = summed(distinct.select("_vector", "_weight"), sums, "long")
    if not len(totals):
        return vectors.sparkSession.createDataFrame([], f"{id_column} {schema}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    n, total = int(totals[-1]), totals[:-1]
    near = np.array([int(s) // n for s in total], np.int64)
    rest = np.array([(int(s) % n) / n for s in total])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (whole_matrix(batch.column("_vector")) - near) - rest

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(batch)
        return (x * batch.column("_weight").to_numpy()[:, None]).T @ x

    covariance = summed(distinct.select("_vector", "_weight"), products, "double").reshape(len(total), -1) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    used = min(components, int((values > LEAST_SHARE * max(values.sum(), 1e-300)).sum()))
    projection = directions[:, :used] / np.sqrt(values[:used])
    remainder = np.array([int(s) % n for s in total], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = centred(batch)
            fits = ((x * n) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            apart = np.where(fits[:, None], whole_matrix(batch.column("_vector")) - near, 0) * n - np.where(fits[:, None], remainder, 0)
            results = pa.array(list(x @ projection), pa.list_(pa.float64()))
            columns = [batch.column("_one"), batch.column("_two"), batch.column("_weight"), pa.array((apart**2).sum(1), mask=~fits), results]
            yield pa.RecordBatch.from_arrays(columns, names=["_one", "_two", "_weight", "deviation", "whitened"])

    done = stored(distinct.mapInArrow(project, "_one long, _two long, _weight long, deviation long, whitened array<double>"), "whitened-vectors")

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("whitened"), used)
        return (x * batch.column("_weight").to_numpy()[:, None]).T @ x

    error = np.abs(summed(done.select("whitened", "_weight"), whitened_products, "double").reshape(used, used) / n - np.eye(used)).max() if used else 0.0
    explained = F.array(*[F.lit(float(v)) for v in values[:used] / max(values.sum(), 1e-300)]).cast("array<double>")
    back = rows.select("_id", "_one", "_two").join(done, ["_one", "_two"])
    return back.select(F.col("_id").alias(id_column), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
