"""Whitening of embeddings: directions without correlation, each of unit variance.

Components are put on a grid of whole numbers, so that identical vectors are
recognised exactly. These are grouped first, and from then on every distinct
vector is handled once: it enters the covariance with its number of rows or with
one as its weight, is whitened, and is joined back to its rows by a digest.

Tasks centre their vectors before they multiply them, and pass on one matrix
each, of the size of a vector squared. The eigenvectors of the summed matrix are
found on the driver; nothing there grows with the number of vectors.

Defined results: vectors that are null or hold null or non-finite components take
no part, nor do those of another length than most. Components without variance
are left out, so equal vectors alone give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

#: Steps of the grid in a unit.
SCALE = 256

#: Variance, as a share of the largest, below which a component is rounding error.
_NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """A fitted transformation: ``(x - sums / weight) @ axes.T`` has unit variances."""

    weight: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.weight for s in self.sums])


def on_grid(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the whole numbers ``x`` of every usable vector."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform(value, lambda c: F.floor(c * scale)).alias("x"))


def _digest(x: str) -> F.Column:
    return F.unhex(F.md5(F.concat_ws(",", F.col(x).cast("array<string>"))))


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """The covariance matrix of an array column, each row counted ``weight`` times, of ``total`` in all."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(mean), len(mean)))
        for batch in batches:
            values = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean
            found += (values * batch.column("weight").to_numpy()[:, None]).T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(found.tolist())], ["i", "products"])

    parts = vectors.select(column, "weight").mapInArrow(products, "i int, products array<double>")
    summed = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()
    result = np.zeros((len(mean), len(mean)))
    result[summed["i"], summed["j"]] = summed["product"] / total
    return result


def fit(distinct: DataFrame, components: int) -> Whitening:
    """The ``components`` directions of largest variance, or as many as have any, of distinct vectors ``x`` with a ``weight`` each."""
    # Exact: a sum of whole numbers has no rounding in decimals.
    weighted = F.sum(F.col("c").cast("decimal(19,0)") * F.col("weight")).alias("s")
    sums = [int(r.s) for r in distinct.select("weight", F.posexplode("x").alias("i", "c")).groupBy("i").agg(weighted).orderBy("i").collect()]
    total = distinct.agg(F.sum("weight")).first()[0] or 0
    found = Whitening(total, sums, np.zeros((0, len(sums))), np.zeros(0))
    if not sums:
        return found
    matrix = covariance(distinct, "x", found.mean, total)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values)[:components]
    order = order[values[order] > _NO_VARIANCE * max(values.max(), 1e-300)]
    found.axes = (directions[:, order] / np.sqrt(values[order])).T
    found.explained = values[order] / np.trace(matrix)
    return found


def _deviation(x: np.ndarray, to: Whitening) -> list[int | None]:
    """Squared distance of each row of ``x`` from the mean, times the squared weight: exact, or null beyond a long."""
    largest = (np.abs(x.astype(np.float64)).max(initial=0) * to.weight + max(map(abs, to.sums))) ** 2 * x.shape[1]
    if largest < 2**62:
        return ((x * to.weight - np.array(to.sums)) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * to.weight - np.array(to.sums, object)) ** 2).sum(1)
    return [d if d < 2**63 else None for d in exact]


def whitened(vectors: DataFrame, components: int = 4, count_rows: bool = False, scale: int = SCALE) -> tuple[DataFrame, Whitening, float]:
    """Per usable vector ``vec_id``, the ``whitened`` components and its ``deviation``; the transformation, and its error.

    Repeated vectors weigh as much as their rows with ``count_rows``, else as
    much as one. The error is the largest difference between the covariance of
    the whitened vectors, measured again, and the identity.
    """
    rows = on_grid(vectors, scale)
    weight = F.count("*") if count_rows else F.max(F.lit(1).cast("long"))
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    # One row per length in use.
    usual = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (usual.length if usual else 0))
    found = fit(distinct, components)

    @F.arrow_udf("whitened array<double>, deviation long")
    def whiten(xs: pa.Array) -> pa.Array:
        x = xs.flatten().to_numpy(zero_copy_only=False).reshape(len(xs), len(found.sums))
        made = (x - found.mean) @ found.axes.T
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * made.shape[1], pa.int32()), pa.array(made.ravel()))
        return pa.StructArray.from_arrays([values, pa.array(_deviation(x, found) if len(x) else [], pa.int64())], ["whitened", "deviation"])

    made = materialize(distinct.select(_digest("x").alias("digest"), "weight", whiten("x").alias("made")).select("digest", "weight", "made.*"), "whitened-vectors")
    error = 0.0
    if k := len(found.axes):
        mean = made.agg(*(F.sum(F.get("whitened", F.lit(i)) * F.col("weight")) / found.weight for i in range(k))).first()
        error = float(np.abs(covariance(made, "whitened", np.array(mean), found.weight) - np.eye(k)).max())
    joined = rows.select("vec_id", _digest("x").alias("digest")).join(made, "digest")
    return joined.select("vec_id", "whitened", "deviation"), found, error


def whitening_report(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component, numbered from 1, with the component's share of the variance as ``explained``."""
    made, found, error = whitened(vectors, components)
    shares = F.lit(found.explained.tolist()) if len(found.explained) else F.array().cast("array<double>")
    by_component = made.select("vec_id", F.posexplode("whitened").alias("i", "whitened"), "deviation")
    return by_component.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(found.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
