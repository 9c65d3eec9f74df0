"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into blocks.  Two fingerprints that differ in at most d
bits agree in at least (blocks - d) of them, so a join on every choice of that many
blocks meets all close pairs.  The pairs are then verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.words import encode
from salesmart.operators.components import connected_components
from salesmart.workspace import shared_root

SHINGLES_AT_ONCE = 1 << 14


def text_fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 for a text without words."""
    words = encode(text).split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(len(words) - shingle_words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES_AT_ONCE):
        to = at + SHINGLES_AT_ONCE
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:to], stops[at:to])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a long.

    Texts are lower-cased (A-Z) and split at ASCII white space; a text with fewer
    words than a shingle is one shingle; a null, empty or blank text gives 0.
    """

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], index=texts.index, dtype="int64")

    return simhash(text)


def block_keys(value: Column, max_distance: int, blocks: int) -> Column:
    """Array with the joined bits of every choice of (blocks - max_distance) blocks, and the choice's number."""
    bounds = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_distance)):
        mask = sum(((1 << (bounds[i + 1] - bounds[i])) - 1) << bounds[i] for i in chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def link_block(key: np.ndarray, value: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs among rows of one key, thinned to what keeps them connected.

    ``key`` is sorted.  All pairs of a key are compared, at growing distance in the
    sorted order; a pair is returned only if no earlier ones connect it already, so a
    group of near copies gives about as many pairs as it has members.
    """
    label = np.arange(len(key))
    left, right = [], []
    first = np.arange(len(key) - 1)
    step = 1
    while len(first):
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        new = first[label[first] != label[first + step]]
        near = new[np.bitwise_count(value[new] ^ value[new + step]) <= max_distance]
        if len(near):
            left.append(value[near])
            right.append(value[near + step])
            a, b = near, near + step
            while True:
                low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
                open_ = low != high
                if not open_.any():
                    break
                np.minimum.at(label, high[open_], low[open_])
                while (label[label] != label).any():
                    label = label[label]
        step += 1
    if not left:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate(left), np.concatenate(right)


def close_pairs(values: DataFrame, max_distance: int, blocks: int = 6, group_rows: int = 4096) -> DataFrame:
    """Links (a, b) between distinct 64-bit values that differ in at most ``max_distance`` bits.

    ``values`` has one column ``value`` of distinct longs.  Every close pair is
    connected by the links, directly or through other close pairs.  A key with more
    than ``group_rows`` values is cut into parts, and each pair of parts is compared
    in its own group, so no task holds a whole large group.
    """
    keyed = values.select(F.explode(block_keys(F.col("value"), max_distance, blocks)).alias("key"), "value")
    large = (
        keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_rows)
        .select("key", F.ceil(F.col("n") / group_rows).cast("int").alias("parts")).checkpoint()
    )
    large = F.broadcast(large) if large.count() <= 100_000 else large
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    pairs_of_parts = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)),
    )
    cells = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs_of_parts)).alias("cell"), "value"
    )

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(key, value):
            a, b = link_block(key, value, max_distance)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            key = np.concatenate([key, batch["cell"].to_numpy()])
            value = np.concatenate([value, batch["value"].to_numpy().view(np.uint64)])
            if not len(key):
                continue
            last = np.searchsorted(key, key[-1])
            yield links(key[:last], value[:last])
            key, value = key[last:], value[last:]
        yield links(key, value)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(link, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 6
) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, text_hash, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the least doc_id reachable over links.  Equal
    fingerprints are joined first, so copies are never compared with one another.
    There is one result row per input row, repeated rows and null ids included; a
    group in which every id is null has a null component.  ``text_hash`` tells apart
    rows that share an id.
    """
    shared_root(documents.sparkSession)
    printed = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("value")
    ).checkpoint()
    distinct = printed.groupBy("value").agg(F.min("doc_id").alias("least_id")).checkpoint()
    links = close_pairs(distinct.select("value"), max_distance, blocks)
    groups = distinct.join(
        connected_components(links, "a", "b").withColumnRenamed("node", "value"), "value", "left"
    ).withColumn("component", F.coalesce("component", "value"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id")).hint("rebalance")
    found = groups.join(least, "component").select("value", "component_id").checkpoint()
    return printed.join(found.hint("rebalance"), "value").select(
        "doc_id", "text_hash", F.col("value").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 6
) -> DataFrame:
    """The documents without near copies: of each group the one with the least doc_id stays.

    Rows that share id and text count once.  Documents whose whole group has no id
    are kept once per text.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance, blocks)
    kept = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component_id", "fingerprint")
        .agg(F.min("text_hash").alias("kept_hash"))
        .select(F.col("component_id").alias("kept_id"), "kept_hash")
        .distinct()
    )
    whole = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document"))
    met = whole.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
    return met.dropDuplicates(["doc_id", "text_hash"]).select("document.*")
