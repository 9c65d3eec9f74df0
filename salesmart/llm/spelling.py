"""Grouping the spelling variants of words: pairs that differ by one letter.

Words become rows of letter counts.  A product of such a block with its transpose gives
the squared distance of every pair in it: 1 where one letter was added or left out, 2
where one was replaced.  Pairs at a distance of at most 2, of equal or adjacent length,
are then compared letter by letter.

To keep the blocks small, the alphabet is dealt to four parts of about equal weight.  One
edit touches at most two of them, so words that are near agree in the letters of at
least two parts.  Words are therefore compared only where they agree in two whole parts,
for each of the six choices of two.  No near pair is lost.  A block that is still large
is cut into tiles, and each pair of tiles is a block of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import shared_root

LETTERS = "[A-Za-zÀ-ÿ]+"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

PARTS = 4
# The choices of two parts in which near words may have to agree.
KEPT = tuple(combinations(range(PARTS), 2))


def count_words(documents: DataFrame, min_length: int, pattern: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each run of letters of at least ``min_length`` occurs.

    A-Z are lower-cased.  Null texts have no words.  Counts are added up for each batch of
    texts before they are shuffled, so a frequent word costs one row a batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        for batch in batches:
            runs, seen = Counter(), Counter()
            for text in batch["text"]:
                runs.update(find(text.as_py() or ""))
            for run, n in runs.items():
                seen[run.translate(ASCII_LOWER)] += n
            long = [(word, n) for word, n in seen.items() if len(word) >= min_length]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"]
            )

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of all words, dealt to the parts so that each holds about as many occurrences."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    weights = letters.groupBy("letter").count().collect()  # one row per letter of the alphabet
    parts, totals = [""] * PARTS, [0] * PARTS
    for letter, weight in sorted(weights, key=lambda row: (-row[1], row[0])):
        lightest = totals.index(min(totals))
        parts[lightest] += letter
        totals[lightest] += weight
    return parts


def comparison_blocks(words: DataFrame, parts: list[str], tile_words: int) -> DataFrame:
    """Each word once per choice of two parts, with the letters it has of them.

    ``kept`` numbers the choice and ``letters`` are the word's letters of both parts, in
    order.  Where more than ``tile_words`` words share them, words are dealt to tiles and
    go to every pair of tiles that holds theirs; ``tile_a`` and ``tile_b`` name the pair.
    """
    others = ["".join(parts[p] for p in range(PARTS) if p not in kept) for kept in KEPT]
    chosen = [
        F.struct(F.lit(i).alias("kept"), F.array_join(F.array_sort(F.split(F.translate("word", drop, ""), "")), "").alias("letters"))
        for i, drop in enumerate(others)
    ]
    keyed = words.select("word", "n", F.inline(F.array(*chosen)))
    large = keyed.groupBy("kept", "letters").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tile_words)
    tiles = F.coalesce(F.ceil(F.col("size") / tile_words), F.lit(1)).cast("int")
    placed = keyed.join(large.hint("rebalance"), ["kept", "letters"], "left").select(
        "word", "n", "kept", "letters", tiles.alias("tiles"), F.pmod(F.xxhash64("word"), tiles).cast("int").alias("tile")
    )
    return placed.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "word", "n", "kept", "letters", "tile", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b")
    )


def letter_codes(words: list[str], width: int) -> np.ndarray:
    """Code points of words of at most ``width`` letters, one row a word, filled up with 0."""
    joined = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).reshape(len(words), width)


def one_edit_apart(short: np.ndarray, long: np.ndarray, short_length: np.ndarray, long_length: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one added to ``short``, turns each row into the other."""
    same = short == long
    replaced = (short_length == long_length) & ((~same).sum(axis=1) == 1)
    at = np.arange(short.shape[1])
    first = np.where(same.all(axis=1), short.shape[1], same.argmin(axis=1))
    shifted = np.ones_like(same)
    shifted[:, :-1] = short[:, :-1] == long[:, 1:]
    rest = (at >= first[:, None]) & (at < short_length[:, None])
    added = (long_length == short_length + 1) & (shifted | ~rest).all(axis=1)
    return replaced | added


def near_pairs(codes: np.ndarray, part_of: np.ndarray, counts: np.ndarray, kept: int, rows: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs (i, j) of a block whose words are sorted by length.

    ``codes`` are letter codes and ``counts`` the letter counts, whose columns belong to
    the parts ``part_of``.  A pair that agrees in more than two parts meets in several
    blocks; it is returned only where ``kept`` is the first choice it agrees in.
    """
    lengths = counts.sum(axis=1).astype(np.int64)
    norms = (counts * counts).sum(axis=1)
    found_i, found_j = [], []
    for start in range(0, len(codes), rows):
        end = min(start + rows, len(codes))
        last = np.searchsorted(lengths, lengths[end - 1] + 1, side="right")
        distance = norms[start:end, None] + norms[None, start:last] - 2 * (counts[start:end] @ counts[start:last].T)
        i, j = np.nonzero((distance > 0) & (distance <= 2))  # at 0 both have the same letters
        i, j = i[j > i] + start, j[j > i] + start
        found_i.append(i)
        found_j.append(j)
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    near = one_edit_apart(codes[i], codes[j], lengths[i], lengths[j])
    i, j = i[near], j[near]
    differs = np.zeros((len(i), PARTS), dtype=bool)
    for part in range(PARTS):
        differs[:, part] = (counts[i][:, part_of == part] != counts[j][:, part_of == part]).any(axis=1)
    first = np.full(len(i), -1)
    for choice, (a, b) in reversed(list(enumerate(KEPT))):
        first[~differs[:, a] & ~differs[:, b]] = choice
    return i[first == kept], j[first == kept]


def near_words(words: DataFrame, tile_words: int = 4096, task_words: int = 50_000) -> DataFrame:
    """Words that have near words: ``word``, ``n_near`` and the most frequent of them.

    Takes each word once with its count ``n``.  ``form`` is the near word of largest
    count ``form_n``, the first in code-point order among equals.
    """
    parts = alphabet_parts(words)
    alphabet = "".join(parts)
    letter_order = np.argsort(np.array([ord(c) for c in alphabet], dtype=np.uint32))
    letters = np.array([ord(c) for c in alphabet], dtype=np.uint32)[letter_order]
    part_of = np.repeat(np.arange(PARTS), [len(p) for p in parts])[letter_order]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(length=rows["word"].str.len())
        rows = rows.sort_values(["kept", "letters", "tile_a", "tile_b", "length", "word"], ignore_index=True)
        words_here, counts_here = rows["word"].to_numpy(), rows["n"].to_numpy()
        blocks = rows[["kept", "letters", "tile_a", "tile_b"]]
        starts = np.flatnonzero((blocks != blocks.shift()).any(axis=1))
        left, right = [], []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            if end - start < 2:
                continue
            codes = letter_codes(words_here[start:end].tolist(), int(rows["length"].iat[end - 1]))
            row, at = np.nonzero(codes)
            counts = np.zeros((end - start, len(letters)), dtype=np.float32)
            np.add.at(counts, (row, np.searchsorted(letters, codes[row, at])), 1)
            i, j = near_pairs(codes, part_of, counts, int(rows["kept"].iat[start]))
            if rows["tile_a"].iat[start] != rows["tile_b"].iat[start]:
                tile = rows["tile"].to_numpy()[start:end]
                i, j = i[tile[i] != tile[j]], j[tile[i] != tile[j]]
            left += [i + start, j + start]
            right += [j + start, i + start]
        if not left:
            return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
        pairs = pd.DataFrame({"at": np.concatenate(left), "near": np.concatenate(right)})
        pairs = pairs.assign(word=words_here[pairs["at"]], form=words_here[pairs["near"]], form_n=counts_here[pairs["near"]])
        best = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True]).groupby("word", sort=False)
        return best.agg(n_near=("near", "size"), form_n=("form_n", "first"), form=("form", "first")).reset_index()

    blocks = comparison_blocks(words, parts, tile_words)
    tasks = words.select(F.ceil(F.count(F.lit(1)) * len(KEPT) / task_words)).first()[0] or 1
    task = F.pmod(F.xxhash64("kept", "letters", "tile_a", "tile_b"), F.lit(tasks))
    found = blocks.groupBy(task).applyInPandas(compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def follow_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, where a chain of (word, form) ends.  Chains must not be circular.

    Every round doubles the steps taken, so chains of a million links need twenty.
    """
    shared_root(links.sparkSession)
    reached = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        reached = moved.drop("next")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return reached


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the more frequent word that it may be a slip of.

    Keeps words of at least ``min_length`` letters that occur ``min_count`` times.  Near
    words differ by one letter added, left out or replaced.  ``form`` is a word's most
    frequent near word if that occurs at least ``ratio`` times as often, else null, and
    ``root`` is where following forms ends: the word itself if it has none.  ``n``,
    ``n_near`` and ``form_n`` are the word's count, its number of near words and the
    form's count.  Reads only the column ``text``.
    """
    shared_root(documents.sparkSession)
    words = count_words(documents, min_length).where(F.col("n") >= min_count).checkpoint()
    near = near_words(words)
    usual = F.col("form_n") >= ratio * F.col("n")
    found = (
        words.join(near, "word", "left")
        .select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
