"""Text quality by the votes of similar labelled texts.

Texts become latent-semantic vectors: counts of byte triples, damped and weighted by how
rare they are among the labelled texts, then projected on the leading singular vectors.
Every document is compared with every labelled vector, in blocks, and its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.labels import is_held_out, known_labels, text_share

TRIPLES = 4096
BLOCK_ROWS = 256
COUNTED_BYTES = 1 << 20


def triple_counts(text: str | None) -> np.ndarray:
    """How often the text holds each byte triple, hashed to ``TRIPLES`` numbers, case kept."""
    data = np.frombuffer(("" if text is None else text).encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(TRIPLES, dtype=np.int64)
    for at in range(0, max(len(data) - 2, 0), COUNTED_BYTES):
        part = data[at : at + COUNTED_BYTES + 2].astype(np.uint32)
        mixed = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(20), minlength=TRIPLES)
    return counts


def damped(texts: pd.Series) -> np.ndarray:
    """Rows of logarithmic counts, one per text."""
    return np.log1p(np.array([triple_counts(t) for t in texts], dtype=np.float32).reshape(-1, TRIPLES))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Projection to latent-semantic space, and the labelled vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(counts) @ self.projection)

    def vote(self, texts: pd.Series) -> Iterator[np.ndarray]:
        """Share of label 1 among each text's nearest labelled texts, weighted by similarity."""
        for at in range(0, len(texts), BLOCK_ROWS):
            cosine = self.place(damped(texts.iloc[at : at + BLOCK_ROWS])) @ self.vectors.T
            k = min(self.neighbours, cosine.shape[1])
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64) ** 4 + 1e-9
            yield (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)

    def score(self, spark, text: Column) -> Column:
        """Quality from 0 to 1.  Null, empty and very short texts are equally near to all and get a mixed vote."""
        sent = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            votes = list(sent.value.vote(texts))
            return pd.Series(np.concatenate(votes) if votes else [], index=texts.index, dtype="float64")

        return quality(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    divisor: int = 5,
    remainder: int = 0,
    max_labelled: int = 4_000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Learn from labelled documents outside the held-out part (CRC-32 of the id modulo ``divisor``).

    ``max_labelled`` bounds the labelled texts that are used (in expectation: they are
    taken by the hash of the text, and copies count once), so the vectors sent to the
    executors have a fixed size.  Without labelled texts every score is one half.
    """
    open_labels = known_labels(labels, "quality").where(~is_held_out(F.col("doc_id"), divisor, remainder))
    share = min(1.0, max_labelled / max(open_labels.count(), 1))
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull() & (text_share(F.col("text")) <= share))
        .join(open_labels, "doc_id")
        .groupBy(F.xxhash64("text").alias("key"))
        .agg(F.first("text").alias("text"), F.max("label").alias("label"))
    )

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key")
        counts = damped(part["text"])
        rarity = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
        weighted = unit_rows(counts) * rarity
        size = min(dimensions, len(counts))
        sketch = weighted @ np.random.default_rng(7).standard_normal((TRIPLES, size + 16)).astype(np.float32)
        for _ in range(4):
            sketch = weighted @ (weighted.T @ np.linalg.qr(sketch)[0])
        basis = np.linalg.svd(np.linalg.qr(sketch)[0].T @ weighted, full_matrices=False)[2][:size]
        projection = (rarity[:, None] * basis.T).astype(np.float32)
        vectors = unit_rows(unit_rows(counts) @ projection)
        return pd.DataFrame(
            {"projection": [projection.ravel()], "vectors": [vectors.ravel()], "labels": [part["label"].to_numpy(np.float32)]}
        )

    fitted = rows.groupBy().applyInPandas(
        fit, "projection array<float>, vectors array<float>, labels array<float>"
    ).collect()
    if not fitted:
        return QualityModel(
            np.zeros((TRIPLES, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32), neighbours
        )
    found = [np.array(column, dtype=np.float32) for column in fitted[0]]
    return QualityModel(found[0].reshape(TRIPLES, -1), found[1].reshape(len(found[2]), -1), found[2], neighbours)
