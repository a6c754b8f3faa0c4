"""Approximate nearest neighbours with a permutation index.

Vectors that lie far apart, out of a bounded sample, serve as pivots. The index keeps
for every vector the order of the pivots from nearest to farthest. A search posts the vectors of
a block in inverted files, one for each pivot among a vector's ``POSTED``
nearest; a query takes those that share a near pivot with it, ranks them by the
footrule distance between the two orders, and reranks the best ``1 / RERANKED``
of the block by exact cosine. Near copies have almost the same order, which says
little about which of them is nearer, so all rows that close are reranked.

The stated queries meet all rows in blocks of bounded size on either side, so
that no task grows with the table, whatever the vectors look like.

Defined results: vectors that are null, zero, or hold null or non-finite
components take no part, neither as query nor as candidate. Ties go to the
smaller id. A query gets fewer neighbours if there are fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, POSTED, RERANKED = 128, 16, 16
#: Vectors from which the pivots are chosen.
SAMPLE = 2048
#: Orders of n pivots are almost the same up to a footrule distance of n * n / ALIKE; unrelated ones are some n * n / 3 apart.
ALIKE = 32
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the vectors that have a direction."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay in range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """At most ``count`` different vectors: out of a sample by hash, each the farthest from those before it.

    A plain sample would hold many near copies where the table does, and their order among each other is noise.
    """
    sample = vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE)
    rows = [r.embedding for r in sample.collect()]
    if not rows:
        return np.zeros((0, 1))
    known = _unit(np.array(rows))
    chosen, nearest_chosen = [0], known @ known[0]
    while len(chosen) < min(count, len(known)):
        nearest_chosen[chosen[-1]] = np.inf
        chosen.append(int(np.argmin(nearest_chosen)))
        nearest_chosen = np.maximum(nearest_chosen, known @ known[chosen[-1]])
    return known[chosen]


def with_permutation(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The index: ``vectors`` with ``ranks``, one byte for each pivot with its place in the order of nearness."""

    @F.arrow_udf("binary")
    def ranks(embeddings: pa.Array) -> pa.Array:
        if not len(embeddings):
            return pa.array([], pa.binary())
        near = _unit(embeddings.flatten().to_numpy(zero_copy_only=False).reshape(len(embeddings), -1)) @ pivots.T
        order = np.argsort(-near, axis=1, kind="stable")
        place = np.empty(order.shape, np.uint8)
        np.put_along_axis(place, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
        return pa.array([row.tobytes() for row in place], pa.binary())

    return vectors.withColumn("ranks", ranks("embedding"))


def _search_block(queries: pd.DataFrame, rows: pd.DataFrame, neighbours: int) -> Iterator[tuple[int, int, float]]:
    """The nearest rows of one block for each query, as query id, row id and cosine."""
    rows = rows.sort_values("vec_id", kind="stable")
    matrix = lambda frame: (_unit(np.stack(frame["embedding"])), np.frombuffer(b"".join(frame["ranks"]), np.uint8).reshape(len(frame), -1))
    (vectors, places), (wanted, query_places) = matrix(rows), matrix(queries)
    ids = rows["vec_id"].to_numpy()
    posted = places < POSTED
    files = [np.flatnonzero(posted[:, pivot]) for pivot in range(places.shape[1])]
    places = places.astype(np.int16)
    most = max(20 * neighbours, len(rows) // RERANKED)
    for query_id, query, place in zip(queries["vec_id"], wanted, query_places):
        shares = np.zeros(len(rows), bool)
        for pivot in np.flatnonzero(place < POSTED):
            shares[files[pivot]] = True
        found = np.flatnonzero(shares & (ids != query_id))
        if len(found) < neighbours:
            found = np.flatnonzero(ids != query_id)
        if len(found) > most:
            footrule = np.abs(places[found] - place.astype(np.int16)).sum(1, dtype=np.int64)
            # Of equally distant rows, those with smaller ids come first.
            taken = footrule * ALIKE <= len(place) ** 2
            taken[np.argpartition(footrule * len(rows) + found, most)[:most]] = True
            found = found[taken]
        score = vectors[found] @ query
        for k in np.lexsort((ids[found], -score))[:neighbours]:
            yield int(query_id), int(ids[found[k]]), float(score[k])


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5) -> DataFrame:
    """The ``neighbours`` nearest rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and cosine ``score``."""
    known = usable(vectors)
    index = with_permutation(known, choose_pivots(known))
    n_rows, n_queries = known.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = 1 + n_rows // BLOCK_ROWS, 1 + n_queries // BLOCK_QUERIES
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = index.select("*", block(across).alias("across"), every(down).alias("down"))
    queries = index.where(is_query).select("*", every(across).alias("across"), block(down).alias("down"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = _search_block(queries, rows, neighbours) if len(queries) and len(rows) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    tiles = queries.groupBy("across", "down").cogroup(rows.groupBy("across", "down"))
    found = tiles.applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
