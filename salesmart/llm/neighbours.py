"""Approximate nearest neighbours with learnt partitions.

The neighbour graph of a bounded sample is cut into balanced parts with few edges
between them.  A small neural classifier learns which part a vector's neighbours lie in.
It places every row in one part and sends each query to its most probable parts,
where all rows are compared with it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import shared_root


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int, block: int = 256) -> np.ndarray:
    """The k nearest other rows of each row, by cosine."""
    k = min(k, len(vectors) - 1)
    found = []
    for at in range(0, len(vectors), block):
        cosine = vectors[at : at + block] @ vectors.T
        cosine[np.arange(len(cosine)), at + np.arange(len(cosine))] = -2
        # a copy, since a slice would keep the order of all rows in memory
        found.append(np.argpartition(-cosine, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, steps: int = 60) -> np.ndarray:
    """Halve the graph again and again along its smoothest direction; parts differ by a row at most.

    The direction comes from repeated averaging over neighbours, which converges to the
    vector that varies least along edges.
    """
    part = np.zeros(len(graph), dtype=np.int64)
    rng = np.random.default_rng(11)
    made = 1
    while made < parts:
        value = rng.standard_normal(len(graph))
        size = np.maximum(np.bincount(part, minlength=made), 1)
        inside = part[graph] == part[:, None]
        for _ in range(steps):
            spread = np.bincount(graph[inside], np.repeat(value, inside.sum(axis=1)), minlength=len(graph))
            value = value + (value[graph] * inside).sum(axis=1) + spread
            value -= (np.bincount(part, value, minlength=made) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2, minlength=made) / size)[part] + 1e-12
        order = np.lexsort([value, part])
        place = np.arange(len(graph)) - np.concatenate([[0], np.cumsum(size)[:-1]])[part[order]]
        part[order] = part[order] * 2 + (place * 2 >= size[part[order]])
        made *= 2
    return part


@dataclass
class Router:
    """Two-layer classifier from unit vectors to parts."""

    hidden: np.ndarray
    out: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum(np.c_[vectors, np.ones(len(vectors), np.float32)] @ self.hidden, 0)
        return np.c_[inner, np.ones(len(vectors), np.float32)] @ self.out

    @staticmethod
    def fit(vectors: np.ndarray, wanted: np.ndarray, width: int = 128, epochs: int = 12, batch: int = 256) -> "Router":
        """Train on the share of each row's neighbours per part (Adam, cross-entropy)."""
        rng = np.random.default_rng(5)
        weights = [
            (rng.standard_normal((vectors.shape[1] + 1, width)) * np.sqrt(2 / vectors.shape[1])).astype(np.float32),
            (rng.standard_normal((width + 1, wanted.shape[1])) * np.sqrt(1 / width)).astype(np.float32),
        ]
        mean, square = [[np.zeros_like(w) for w in weights] for _ in range(2)]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // batch)):
                step += 1
                x = np.c_[vectors[rows], np.ones(len(rows), np.float32)]
                inner = np.maximum(x @ weights[0], 0)
                y = np.c_[inner, np.ones(len(rows), np.float32)]
                logit = y @ weights[1]
                share = np.exp(logit - logit.max(axis=1, keepdims=True))
                error = (share / share.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
                slopes = [x.T @ ((error @ weights[1][:-1].T) * (inner > 0)), y.T @ error]
                for w, m, s, g in zip(weights, mean, square, slopes):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return Router(*weights)


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    sample_rows: int = 16_384,
    part_rows: int = 4_096,
    probe_mass: float = 0.9,
    block_rows: int = 8_192,
) -> DataFrame:
    """The k nearest other rows of each query row: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``.  The score is the cosine in double
    precision; ties go to the smaller id.  Unusable vectors (null, zero, not finite)
    take no part, and only vectors of the same length are compared.  A repeated
    vec_id is one row: that with the first vector in order.

    The router is fitted on about ``sample_rows`` of the different vectors (all, if there are
    fewer), but every row is indexed.  Parts hold about ``part_rows`` rows; there are at most
    512, so beyond two million rows they grow.  Each query visits
    its most probable parts until they hold ``probe_mass`` of the router's probability and k + 1 rows,
    so queries in a clear cluster visit few and those between clusters more.  Of rows with equal vectors only the
    k + 1 smallest ids can be in a result, so the others are left out before the
    comparison.  Parts and queries are cut into blocks of about ``block_rows``.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"), F.max("q").alias("q"))
        .checkpoint()
    )
    same = Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id")
    candidates = rows.select("vec_id", "v", F.row_number().over(same).alias("copy")).where(F.col("copy") <= k + 1).checkpoint()
    count, different = candidates.agg(F.count("copy"), F.count_if(F.col("copy") == 1)).first()
    parts = 1 << int(np.clip(np.ceil(np.log2(max(count, 1) / part_rows)), 3, 9))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        size = sample["v"].str.len().mode()[0]
        found = unit(np.stack(sample["v"][sample["v"].str.len() == size].to_list())).astype(np.float32)
        graph = neighbour_graph(found, 10) if len(found) > 1 else np.zeros((1, 1), np.int64)
        part = balanced_parts(graph, parts)
        wanted = np.zeros((len(found), parts), dtype=np.float32)
        np.add.at(wanted, (np.repeat(np.arange(len(found)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
        router = Router.fit(found, wanted)
        return pd.DataFrame({"hidden": [router.hidden.ravel()], "out": [router.out.ravel()], "size": [size]})

    share = min(1.0, sample_rows / max(different, 1))
    sampled = F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < share * (1 << 20)
    sample = candidates.where((F.col("copy") == 1) & sampled).select("v")
    fitted = sample.groupBy().applyInPandas(fit, "hidden array<float>, out array<float>, size int").first()
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions = fitted["size"]
    router = Router(
        np.array(fitted["hidden"], np.float32).reshape(dimensions + 1, -1), np.array(fitted["out"], np.float32).reshape(-1, parts)
    )

    def routed(vector: Column, mass: float, held: np.ndarray, least: int) -> Column:
        """The most probable parts, until they have the probability ``mass`` and hold ``least`` rows."""

        @F.pandas_udf("array<int>")
        def best_parts(batch: pd.Series) -> pd.Series:
            fits = np.flatnonzero(batch.str.len() == dimensions)
            found = [np.zeros(1, np.int32)] * len(batch)
            if len(fits):
                logits = router.logits(unit(np.stack(batch.iloc[fits].to_list())).astype(np.float32))
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                order = np.argsort(-chance, axis=1, kind="stable").astype(np.int32)
                visits = 1 + (np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1) < mass).sum(axis=1)
                visits = np.minimum(np.maximum(visits, 1 + (np.cumsum(held[order], axis=1) < least).sum(axis=1)), parts)
                for row, best, n in zip(fits, order, visits):
                    found[row] = best[:n]
            return pd.Series(found, index=batch.index, dtype=object)

        # vectors of another length than most are compared in parts of their own
        other = F.array(-F.size(vector))
        return F.when(F.size(vector) == dimensions, best_parts(vector)).otherwise(other)

    placed = candidates.select("vec_id", "v", routed(F.col("v"), 0.0, np.zeros(parts, np.int64), 0)[0].alias("part")).checkpoint()
    sizes = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    held = np.array([sizes.get(part, 0) for part in range(parts)])
    asked = rows.where("q").select(F.col("vec_id").alias("query_id"), "v", F.explode(routed(F.col("v"), probe_mass, held, k + 1)).alias("part")).checkpoint()
    query_sizes = {r["part"]: r["n"] for r in asked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes or not query_sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks_of = lambda counts: F.coalesce(
        F.create_map(*[F.lit(x) for p, n in counts.items() for x in (p, n // block_rows + 1)])[F.col("part")], F.lit(1)
    )
    every = lambda counts: F.explode(F.sequence(F.lit(0), blocks_of(counts) - 1))
    left = placed.withColumn("a", F.pmod(F.xxhash64("vec_id"), blocks_of(sizes)).cast("int")).withColumn("b", every(query_sizes))
    right = asked.withColumn("b", F.pmod(F.xxhash64("query_id"), blocks_of(query_sizes)).cast("int")).withColumn("a", every(sizes))

    def compare(stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(queries):
            base = np.stack(stored["v"].to_list())
            base_unit, ids, norms = unit(base), stored["vec_id"].to_numpy(), np.linalg.norm(base, axis=1)
            keep = min(2 * k + 2, len(base))
            for at in range(0, len(queries), 128):
                part = queries.iloc[at : at + 128]
                wanted = np.stack(part["v"].to_list())
                near = np.argpartition(-(unit(wanted) @ base_unit.T), keep - 1, axis=1)[:, :keep]
                dots = np.einsum("ijk,ik->ij", base[near], wanted)
                scores = dots / (norms[near] * np.linalg.norm(wanted, axis=1)[:, None])
                out.append(pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), keep), "vec_id": ids[near].ravel(), "score": scores.ravel()}))
        found = pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    found = left.groupBy("part", "a", "b").cogroup(right.groupBy("part", "a", "b")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
