"""Exact top-k search by inner product over a pivot-distance index.

Vectors become integers. Each is keyed by its nearest pivot and its distance to
it, and stored in annuli around the pivots. A query first scores its most
promising annuli; its k-th best score there is a floor. By the triangle
inequality, a vector x in an annulus around pivot p is at least |d(q,p) - d(x,p)|
away from query q, which bounds their inner product from above. Annuli whose
bound lies under the floor are skipped; all others are scored in full.

Pivots and annulus edges come from a sample of ``SAMPLE`` vectors. They affect the
speed only: every vector is indexed and results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpolicy.llm.documents import read_text_table, written

SAMPLE = 1024
PIVOTS = 16
RINGS = 8
BLOCK = 1024
SCALE = 256


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, v)`` with floor(scale * x) of each component.

    Left out: null ids, null vectors, and vectors with null or non-finite components. Rows that repeat an id
    count once, with the least of their vectors. Results are exact while inner products stay under 2^53.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * scale).cast("double"))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).groupBy(F.col(id_col).alias("id")).agg(F.min(whole).alias("v"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones are filled with zeros."""
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ranked = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return ranked[ranked.groupby("query_id").cumcount() < k]


def _score(pairs: DataFrame, k: int) -> DataFrame:
    """The k best ``(query_id, id, score)`` of each query over the block pairs of each task."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            for b in batch.itertuples():
                q, x = np.frombuffer(b.query_ids, np.int64), np.frombuffer(b.ids, np.int64)
                s = np.frombuffer(b.queries, np.float64).reshape(len(q), -1) @ np.frombuffer(b.matrix, np.float64).reshape(len(x), -1).T
                s[q[:, None] == x] = -np.inf
                # Ids ascend within a block, so a stable sort leaves ties with the smaller id.
                top = np.argsort(-s, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(s, top, 1)
                some = np.isfinite(best)
                held.append(pd.DataFrame({"query_id": np.repeat(q, top.shape[1])[some.ravel()], "id": x[top[some]], "score": best[some]}))
                rows += len(held[-1])
                if rows > 500_000:
                    held = [_best(pd.concat(held), k)]
                    rows = 0
        if held:
            yield _best(pd.concat(held), k).astype({"score": "int64"})

    return pairs.mapInPandas(score, "query_id long, id long, score long")


def top_k(vectors: DataFrame, k: int, is_query, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring other vectors of every query: ``(query_id, rank, id, score)``, ties to smaller ids.

    ``is_query`` turns the id column into a condition. Ids are 64-bit integers. Fewer than ``k`` other vectors
    give fewer rows; vectors of different lengths compare as if filled up with zeros.
    """
    whole = written(integer_vectors(vectors, id_col, vector_col), "top_k_vectors")
    sample = whole.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    width = max(whole.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    pivots = _matrix(sample["v"][:PIVOTS], width) if len(sample) else np.zeros((1, width))
    near = _distances(_matrix(sample["v"], width), pivots).min(1) if len(sample) else np.zeros(1)
    edges = np.quantile(near, np.arange(1, RINGS) / RINGS)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            m = _matrix(batch["v"], width)
            d = _distances(m, pivots)
            nearest = d.argmin(1)
            distance = d[np.arange(len(m)), nearest] if len(m) else np.zeros(0)
            yield pd.DataFrame({"id": batch["id"], "annulus": nearest * RINGS + np.searchsorted(edges, distance),
                                "distance": distance, "norm": (m * m).sum(1), "v": batch["v"]})

    keyed = written(whole.mapInPandas(key, "id long, annulus int, distance double, norm double, v array<double>"), "top_k_keys")
    annuli = (keyed.groupBy("annulus").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm"),
                                           F.count("*").alias("n")).orderBy("annulus").toPandas())  # at most PIVOTS x RINGS rows

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for annulus, rows in batch.groupby("annulus"):
                for i in range(0, len(rows), BLOCK):
                    part = rows[i:i + BLOCK].sort_values("id")
                    yield pd.DataFrame({"annulus": [annulus], "ids": [part["id"].to_numpy(np.int64).tobytes()], "matrix": [_matrix(part["v"], width).tobytes()]})

    # Ranges over annulus and id hash split a crowded annulus among tasks.
    index = keyed.repartitionByRange("annulus", F.xxhash64("id")).sortWithinPartitions("annulus").mapInPandas(
        blocks, "annulus int, ids binary, matrix binary")

    def visits(first: bool):
        def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), BLOCK):
                    part = batch[i:i + BLOCK]
                    q = _matrix(part["v"], width)
                    d = _distances(q, pivots)[:, annuli["annulus"] // RINGS]
                    gap = np.maximum(np.maximum(annuli["near"].to_numpy() - d, d - annuli["far"].to_numpy()), 0)
                    bound = ((q * q).sum(1)[:, None] + annuli["norm"].to_numpy() - gap * gap) / 2
                    order = np.argsort(-bound, axis=1, kind="stable")
                    before = np.cumsum(annuli["n"].to_numpy()[order], axis=1) - annuli["n"].to_numpy()[order]
                    early = np.zeros(bound.shape, bool)
                    np.put_along_axis(early, order, before <= k, 1)  # enough annuli for k vectors beside the query
                    if first:
                        wanted = early
                    else:
                        wanted = ~early & (bound * (1 + 1e-9) + 1 >= part["floor"].fillna(-np.inf).to_numpy()[:, None])
                    for j in np.flatnonzero(wanted.any(0)):
                        rows = wanted[:, j]
                        yield pd.DataFrame({"annulus": [annuli["annulus"][j]], "query_ids": [part["id"].to_numpy(np.int64)[rows].tobytes()],
                                            "queries": [q[rows].tobytes()]})
        return plan

    visit = "annulus int, query_ids binary, queries binary"
    queries = whole.where(is_query(F.col("id")))
    seen = written(_score(queries.mapInPandas(visits(True), visit).join(index, "annulus"), k), "top_k_first")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    floors = (seen.withColumn("r", F.row_number().over(ranked)).where(F.col("r") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor")))
    rest = _score(queries.join(floors, "id", "left").mapInPandas(visits(False), visit).join(index, "annulus"), k)
    return (seen.unionByName(rest).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, by integer inner product."""
    found = top_k(read_text_table(spark, root, "embeddings"), 5, lambda i: i % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
