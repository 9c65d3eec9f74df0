"""Toxic text, learnt from confirmed toxic examples and unlabelled text only.

Unlabelled text holds toxic documents too, so it can't serve as the negative class.
Non-negative positive-unlabelled learning corrects for that with the class prior
p: the risk on negatives is estimated as risk(unlabelled) - p * risk(positives) and
is never allowed below zero, which is where a flexible classifier starts to
memorise its positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.labels import is_held_out, known_labels, text_share
from salesmart.llm.words import NOT_ALPHANUMERIC, hash_texts, slices

BUCKETS = 1 << 20
STEM_BYTES = (4, 5, 6, 7, 8)


def feature_numbers(texts: pd.Series) -> Iterator[tuple[np.ndarray, int]]:
    """Feature numbers of each text, repeats included, and its number of words.

    A word counts as a whole and by its first bytes, since inflected forms of an
    insult share their stem.  Both are hashed to ``BUCKETS`` numbers.
    """
    for start, end in slices(texts):
        part = texts.iloc[start:end]
        found = []
        for stem in (0, *STEM_BYTES):
            hashes, _, bounds = hash_texts(part, NOT_ALPHANUMERIC, stem)
            found.append(((hashes >> np.uint64(20)) & np.uint64(BUCKETS - 1)).astype(np.int32))
        for i in range(end - start):
            here = slice(bounds[i], bounds[i + 1])
            yield np.concatenate([f[here] for f in found]), bounds[i + 1] - bounds[i]


def density(counts: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """How strongly a feature shows: grows with its share of the text's words."""
    return np.log1p(200 * counts / np.maximum(words, 1)).astype(np.float32)


@F.pandas_udf(
    T.StructType(
        [
            T.StructField("numbers", T.ArrayType(T.IntegerType())),
            T.StructField("strengths", T.ArrayType(T.FloatType())),
        ]
    )
)
def text_features(texts: pd.Series) -> pd.DataFrame:
    """Distinct feature numbers of each text with their density."""
    rows = []
    for numbers, words in feature_numbers(texts):
        distinct, counts = np.unique(numbers, return_counts=True)
        rows.append((distinct, density(counts, words)))
    return pd.DataFrame({"numbers": [r[0] for r in rows], "strengths": [r[1] for r in rows]})


def fit_weights(
    numbers: list[np.ndarray],
    strengths: list[np.ndarray],
    positive: np.ndarray,
    prior: float,
    steps: int = 200,
    decay: float = 1e-4,
    least_z: float = 4.0,
) -> np.ndarray:
    """A linear classifier that minimises the non-negative risk; the last weight is the bias.

    ``numbers`` and ``strengths`` hold the features of each text.  Only features take
    part that positives hold more often than unlabelled text does, by ``least_z``
    standard errors; the others tell one text from another, not toxic from clean.
    """
    weights = np.zeros(BUCKETS + 1, dtype=np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    if not positive.any() or positive.all():
        return weights
    n_positive, n_other = positive.sum(), (~positive).sum()
    column = np.concatenate(numbers)
    row_of = np.repeat(np.arange(len(numbers), dtype=np.int32), [len(n) for n in numbers])
    from_positive = positive[row_of]
    rate = np.bincount(column[from_positive], minlength=BUCKETS) / n_positive
    other_rate = np.bincount(column[~from_positive], minlength=BUCKETS) / n_other
    floor = np.maximum(other_rate, 1 / n_other)
    z = (rate - other_rate) / np.sqrt(floor * (1 - np.minimum(floor, 0.99)) * (1 / n_positive + 1 / n_other))
    used = np.flatnonzero((z > least_z) & (rate * n_positive >= 3))
    if not len(used):
        return weights
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    column = place[column]
    kept = column >= 0
    row_of, column, value = row_of[kept], column[kept], np.concatenate(strengths)[kept]

    theta = np.zeros(len(used))
    bias = float(weights[-1])
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    share = np.where(positive, 1 / n_positive, 1 / n_other)
    for step in range(1, steps + 1):
        margin = np.bincount(row_of, theta[column] * value, minlength=len(numbers)) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_as_negative = np.logaddexp(0, margin)
        negative_risk = (loss_as_negative * share)[~positive].sum() - prior * (loss_as_negative * share)[positive].sum()
        on_negative = np.where(positive, -prior, 1.0) * chance * share
        if negative_risk >= 0:
            slope = np.where(positive, prior * (chance - 1) * share, 0) + on_negative
        else:
            slope = -on_negative
        gradient = np.empty(len(used) + 1)
        gradient[:-1] = np.bincount(column, slope[row_of] * value, minlength=len(used)) + decay * theta
        gradient[-1] = slope.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        theta -= move[:-1]
        bias -= move[-1]
    weights[used] = theta
    weights[-1] = bias
    return weights


@dataclass
class ToxicityModel:
    """Several linear classifiers; a text's score is the mean of their probabilities."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic.  Null and empty texts get the bias alone."""
        weights = self.weights

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            telling = (weights[:, :-1] != 0).any(axis=0)
            scores = []
            for numbers, words in feature_numbers(texts):
                distinct, counts = np.unique(numbers[telling[numbers]], return_counts=True)
                margins = weights[:, distinct] @ density(counts, words) + weights[:, -1]
                scores.append(float(np.mean(1 / (1 + np.exp(-np.clip(margins, -30, 30))))))
            return pd.Series(scores, index=texts.index, dtype="float64")

        return toxicity(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    divisor: int = 5,
    remainder: int = 0,
    max_positive: int = 3_000,
    max_unlabelled: int = 12_000,
    classifiers: int = 3,
) -> ToxicityModel:
    """Fit on documents outside the held-out part (CRC-32 of the id modulo ``divisor``).

    ``max_positive`` and ``max_unlabelled`` bound the fitted sample (in expectation:
    texts are taken by their hash).  Copies of a text count once.  Each classifier
    sees every positive and its own part of the unlabelled text (confirmed toxic texts among it), in a task of its
    own; only the weights return to the driver.  The class prior is the share of
    toxic documents among all labelled ones outside the held-out part.  Without
    usable positives the model gives every text the prior.
    """
    open_labels = known_labels(labels, "toxic").where(~is_held_out(F.col("doc_id"), divisor, remainder))
    totals = open_labels.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    n_toxic = int(totals["toxic"] or 0)
    prior = float(np.clip((n_toxic + 0.5) / (totals["n"] + 5), 0.001, 0.5))
    positive_share = min(1.0, max_positive / max(n_toxic, 1))
    other_share = min(1.0, max_unlabelled / max(documents.count(), 1))

    texts = documents.select("doc_id", "text").where(
        F.col("text").isNotNull()
        & ~is_held_out(F.col("doc_id"), divisor, remainder)
        & (text_share(F.col("text")) < max(positive_share, other_share))
    )
    marked = texts.join(open_labels.where("label = 1"), "doc_id", "left").select(
        "text", text_share(F.col("text")).alias("share"), F.coalesce("label", F.lit(0)).alias("label")
    )
    sampled = marked.where(
        ((F.col("label") == 1) & (F.col("share") < positive_share)) | (F.col("share") < other_share)
    ).select(F.xxhash64("text").alias("text_hash"), "share", "label", text_features("text").alias("features"))
    once = sampled.groupBy("text_hash").agg(
        F.max("label").alias("toxic"), F.first("share").alias("share"), F.first("features").alias("features")
    )
    # the prior is taken off the risk of unlabelled text, which must therefore hold toxic texts too
    roles = F.concat(
        F.when((F.col("toxic") == 1) & (F.col("share") < positive_share), F.sequence(F.lit(0), F.lit(classifiers - 1))).otherwise(F.array()),
        F.when(F.col("share") < other_share, F.array(-1 - F.pmod("text_hash", F.lit(classifiers)).cast("int"))).otherwise(F.array()),
    )

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        found = fit_weights(
            [f["numbers"] for f in part["features"]],
            [f["strengths"] for f in part["features"]],
            part["label"].to_numpy() == 1,
            prior,
        )
        return pd.DataFrame({"weights": [found]})

    placed = once.select("features", F.explode(roles).alias("role")).select(
        "features",
        F.when(F.col("role") < 0, -1 - F.col("role")).otherwise(F.col("role")).alias("part"),
        (F.col("role") >= 0).cast("int").alias("label"),
    )
    fitted = placed.groupBy("part").applyInPandas(fit, "weights array<float>")
    rows = [np.array(r["weights"], dtype=np.float32) for r in fitted.collect()]
    if not rows:
        rows = [fit_weights([], [], np.zeros(0, dtype=bool), prior)]
    return ToxicityModel(np.array(rows))
