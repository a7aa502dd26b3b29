"""Whitening of embeddings: coordinates without correlation and of unit variance.

Entries are first put on a grid of whole numbers, so that sums over any number
of vectors are exact and do not depend on the order in which tasks finish.
Tasks send sums of their vectors only; the driver sees one matrix of
dimensions x dimensions for each length of vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.eigen import leading_eigenvectors

GRID, OFFSET = 64, 1_000_000
# Entries beyond this size have no exact sums and count as not finite.
LARGEST = float(1 << 34)


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length: exact count and sums, and the components as columns."""

    rows: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    @property
    def centre(self) -> np.ndarray:
        """Whole numbers nearest to the means."""
        return np.array([round(s / self.rows) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """Means less ``centre``."""
        return np.array([(s - self.rows * int(c)) / self.rows for s, c in zip(self.sums, self.centre)])

    def project(self, grid: np.ndarray) -> np.ndarray:
        return ((grid - self.centre) - self.rest) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Exact sum of (n·x - S)² of each vector."""
        offsets = grid - self.centre
        rest = np.array([s - self.rows * int(c) for s, c in zip(self.sums, self.centre)], np.int64)
        if len(rest) * (self.rows * (float(np.abs(offsets).max(initial=0)) + 1)) ** 2 > 2**62:
            offsets, rest = offsets.astype(object), rest.astype(object)
        return ((offsets * self.rows - rest) ** 2).sum(1).tolist()


def grid_vectors(column: pa.Array):
    """(row numbers, whole numbers) of the usable vectors of a column, one pair for each length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    entries = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        vectors = entries[starts[rows][:, None] + np.arange(length)]
        usable = (np.abs(vectors) < LARGEST).all(1)  # false for nulls, which arrive as NaN
        if usable.any():
            yield rows[usable], np.floor(GRID * vectors[usable]).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Count and exact sum of each dimension, by length of vector."""

    def add(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for _, grid in grid_vectors(batch["embedding"]):
                held = found.setdefault(grid.shape[1], [0, 0])
                held[0] += len(grid)
                held[1] = held[1] + grid.sum(0).astype(object)
        for length, (rows, sums) in found.items():
            names = ["length", "dimension", "rows", "total"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * length), pa.array(range(length)), pa.array([rows] * length), pa.array([str(s) for s in sums])], names
            )

    parts = vectors.mapInArrow(add, "length long, dimension long, rows long, total string")
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    found: dict[int, tuple[int, list[int]]] = {}
    for r in parts.groupBy("length", "dimension").agg(F.sum("rows").alias("rows"), total.alias("total")).orderBy("length", "dimension").collect():
        found.setdefault(r.length, (r.rows, []))[1].append(int(r.total))
    return found


def _products(vectors: DataFrame, features) -> dict[int, np.ndarray]:
    """Sum of f·fᵀ over all vectors, by length; ``features`` maps (length, whole numbers) to rows f.

    Every task sends the rows of its own sum, and each row is added up in one place.
    """

    def add(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, grid in grid_vectors(batch["embedding"]):
                rows = features(grid.shape[1], grid)
                found[grid.shape[1]] = found.get(grid.shape[1], 0) + rows.T @ rows
        for length, sums in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * len(sums)), pa.array(range(len(sums))), pa.array(list(sums), pa.list_(pa.float64()))], ["length", "line", "sums"]
            )

    def merge(batches):
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, line, sums in zip(*(batch[name].to_pylist() for name in ("length", "line", "sums"))):
                found[length, line] = found.get((length, line), 0) + np.array(sums)
        if found:
            lengths, lines = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths), pa.array(lines), pa.array(list(found.values()), pa.list_(pa.float64()))], ["length", "line", "sums"]
            )

    schema = "length long, line long, sums array<double>"
    lines = vectors.mapInArrow(add, schema).repartition("length", "line").mapInArrow(merge, schema).collect()
    found: dict[int, list] = {}
    for r in sorted(lines, key=lambda r: (r.length, r.line)):
        found.setdefault(r.length, []).append(r.sums)
    return {length: np.array(rows) for length, rows in found.items()}


def fit_whitening(vectors: DataFrame, components: int = 32) -> dict[int, Whitening]:
    """The whitening of each length of vector in ``vectors`` (embedding), fitted on all of them.

    Reads the vectors three times: for the means, for the covariance about
    them, and to measure how far the whitened vectors are from being white.
    """
    vectors = vectors.select(F.col("embedding").cast("array<double>").alias("embedding"))
    start = {
        length: Whitening(rows, sums, np.zeros(0), np.zeros((length, 0)), 0.0) for length, (rows, sums) in _sums(vectors).items()
    }
    centres = {length: w.centre for length, w in start.items()}
    fitted = {}
    for length, products in _products(vectors, lambda length, grid: (grid - centres[length]).astype(float)).items():
        about = start[length]
        covariance = products / about.rows - np.outer(about.rest, about.rest)
        values, columns = leading_eigenvectors(covariance, components)
        fitted[length] = Whitening(about.rows, about.sums, values, columns, float(np.trace(covariance)))

    def whitened(length: int, grid: np.ndarray) -> np.ndarray:
        return np.column_stack([fitted[length].project(grid), np.ones(len(grid))])

    measured = {}
    for length, products in _products(vectors, whitened).items():
        rows, means = fitted[length].rows, products[-1, :-1] / fitted[length].rows
        error = products[:-1, :-1] / rows - np.outer(means, means) - np.eye(len(means))
        w = fitted[length]
        measured[length] = Whitening(w.rows, w.sums, w.values, w.vectors, w.trace, float(np.abs(error).max(initial=0)))
    return measured


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding), one row per usable vector.

    Columns: vec_id; n, the vectors of this length; deviation, the exact sum of
    (n·x - S)² over the dimensions; whitened and explained, one entry per
    component, largest variance first; identity_error. Vectors that are null,
    empty or hold null, non-finite or extremely large entries are left out.
    Vectors of different lengths are whitened apart. Directions without
    variance have no component, so a single vector gets empty arrays.
    """
    fitted = fit_whitening(vectors, components)

    def project(batches):
        for batch in batches:
            for rows, grid in grid_vectors(batch["embedding"]):
                w = fitted[grid.shape[1]]
                explained = (w.values / w.trace if w.trace else w.values).tolist()
                columns = [
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array([w.rows] * len(rows)),
                    pa.array([str(d) for d in w.deviations(grid)]),
                    pa.array(list(w.project(grid)), pa.list_(pa.float64())),
                    pa.array([explained] * len(rows), pa.list_(pa.float64())),
                    pa.array([w.identity_error] * len(rows)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    narrow = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    id_type = narrow.schema["vec_id"].dataType.simpleString()
    found = narrow.mapInArrow(
        project, f"vec_id {id_type}, n long, deviation string, whitened array<double>, explained array<double>, identity_error double"
    )
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component (from 1); a deviation beyond the range of a long is null."""
    each = whiten(vectors, components).select(
        "vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))
    )
    return each.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )
