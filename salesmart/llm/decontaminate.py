"""Finding benchmark passages in documents with suffix arrays.

Every shard of documents gets a suffix array of its words, and every suffix of every
benchmark item is looked up in it by binary search, one word deeper at a time; suffixes
that begin with the same window are looked up once.  That gives all places where a window
of an item occurs.  Matches are then followed to their end from where they begin, so the
longest verbatim match and its place are known too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.words import NOT_ALPHANUMERIC, hash_texts, slices
from salesmart.workspace import shared_root

MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("longest", T.IntegerType()),
        T.StructField("longest_at", T.IntegerType()),
    ]
)


@dataclass
class Passages:
    """Benchmark items as word numbers, one after another.

    ``item`` and ``left`` give each word's item and how many of its words are left from
    there.  Windows with the same words are one: ``size`` holds its length and ``query`` a
    place where it begins.  ``begins`` lists all such places, by window and then by the
    word before (0 at the start of an item); ``before`` holds both as one number.
    """

    ids: list[str | None]
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    left: np.ndarray
    size: np.ndarray
    query: np.ndarray
    begins: np.ndarray
    before: np.ndarray

    @staticmethod
    def build(ids: list[str | None], texts: list[str | None], window: int) -> "Passages":
        hashes, _, bounds = hash_texts(texts, NOT_ALPHANUMERIC)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        words = words.astype(np.int64) + 1
        sizes = np.diff(bounds)
        item = np.repeat(np.arange(len(ids)), sizes)
        left = bounds[1:][item] - np.arange(len(item))
        size = np.minimum(sizes, window)[item]
        begins = np.flatnonzero(left >= size)
        value = size[begins].astype(np.uint64)
        for depth in range(window):
            inside = depth < size[begins]
            more = value * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(begins + depth, len(words) - 1)]
            value = np.where(inside, more ^ (more >> np.uint64(29)), value)
        _, query, number = np.unique(value, return_index=True, return_inverse=True)
        first = left == sizes[item]
        previous = np.where(first, 0, np.roll(words, 1))[begins]
        before = number * (len(vocabulary) + 2) + previous
        order = np.argsort(before, kind="stable")
        return Passages(ids, vocabulary, words, item, left, size[begins[query]], begins[query], begins[order], before[order])

    def places(self, windows: np.ndarray, previous: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``windows`` begins: (number in ``windows``, place), leaving out the word before, if given."""
        base = windows * (len(self.vocabulary) + 2)
        bounds = [np.searchsorted(self.before, base), np.searchsorted(self.before, base + len(self.vocabulary) + 1, side="right")]
        if previous is not None:
            bounds[1:1] = [np.searchsorted(self.before, base + previous), np.searchsorted(self.before, base + previous, side="right")]
        of, at = [], []
        for low, high in zip(bounds[::2], bounds[1::2]):
            counts = high - low
            of.append(np.repeat(np.arange(len(windows)), counts))
            at.append(np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
        return np.concatenate(of), self.begins[np.concatenate(at)]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` words (prefix doubling)."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < depth and len(words):
        after = np.zeros(len(words), dtype=np.int64)
        after[:-step] = rank[step:] + 1
        distinct, rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)
        if len(distinct) == len(words):
            break
        step *= 2
    return np.argsort(rank, kind="stable")


def bound(column, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted word in its own range of the suffix array, all at once."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) // 2
        found = column(np.minimum(middle, np.maximum(high - 1, 0)))
        less = (found <= wanted) if after else (found < wanted)
        open_ = low < high
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def find_passages(words: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of windows in a shard: (place, window).

    ``words`` are word numbers of the shard with 0 for words that no item has and
    between documents.
    """
    deepest = int(passages.size.max(initial=0))
    array = suffix_array(words, deepest)
    padded = np.concatenate([words, np.zeros(deepest + 1, dtype=words.dtype)])
    window = np.arange(len(passages.query))
    low = np.zeros(len(window), dtype=np.int64)
    high = np.full(len(window), len(array), dtype=np.int64)
    places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    depth = 0
    while len(window):
        wanted = passages.words[passages.query[window] + depth]
        column = lambda at: padded[array[at] + depth]
        first = bound(column, low, high, wanted, after=False)
        high = bound(column, first, high, wanted, after=True)
        low, depth = first, depth + 1
        whole = (passages.size[window] == depth) & (low < high)
        counts = (high - low)[whole]
        starts = np.repeat(low[whole] - np.cumsum(counts) + counts, counts)
        places.append(array[starts + np.arange(counts.sum())])
        windows.append(np.repeat(window[whole], counts))
        more = (passages.size[window] > depth) & (low < high)
        window, low, high = window[more], low[more], high[more]
    return np.concatenate(places), np.concatenate(windows)


def match_lengths(words: np.ndarray, passages: Passages, place: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Verbatim matches as (place, length), each from its first word on.

    A match that the words before it belong to as well is left out: it is part of a
    longer one.
    """
    previous = np.where(place > 0, words[place - 1], 0)
    of, begin = passages.places(window, np.where(previous > 0, previous, len(passages.vocabulary) + 1))
    place, length = place[of], passages.size[window][of]
    alive = np.arange(len(place))
    while len(alive):
        alive = alive[passages.left[begin[alive]] > length[alive]]
        at = place[alive] + length[alive]
        inside = at < len(words)
        alive, at = alive[inside], at[inside]
        alive = alive[words[at] == passages.words[begin[alive] + length[alive]]]
        length[alive] += 1
    return place, length


def match_shard(texts: pd.Series, passages: Passages) -> list[tuple[int, list[int], list[str], int, int]]:
    """One ``MATCHES`` row per text of a shard."""
    hashes, _, bounds = hash_texts(texts, NOT_ALPHANUMERIC)
    sizes = np.diff(bounds)
    if not len(hashes) or not len(passages.words):
        return [(int(n), [], [], 0, -1) for n in sizes]
    near = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    numbers = np.where(passages.vocabulary[near] == hashes, near + 1, 0)
    # a 0 after each text, so that no match runs from one document into the next
    owner = np.repeat(np.arange(len(sizes)), sizes)
    line = np.zeros(len(hashes) + len(sizes), dtype=np.int64)
    line[np.arange(len(hashes)) + owner] = numbers
    # only runs of known words as long as the shortest window can hold a match
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (line > 0).astype(np.int8), [0]])))
    begins, ends = edges[::2], edges[1::2]
    enough = ends - begins >= passages.size.min()
    begins, ends = begins[enough], ends[enough] + 1
    sizes_kept = ends - begins
    kept = np.repeat(begins - np.cumsum(sizes_kept) + sizes_kept, sizes_kept) + np.arange(sizes_kept.sum())
    place, window = find_passages(line[kept], passages)
    longest_at, length = match_lengths(line[kept], passages, place, window)

    starts = bounds[:-1] + np.arange(len(sizes))
    place, longest_at = kept[place], kept[longest_at]
    marks = np.zeros(len(line) + 1, dtype=np.int64)
    np.add.at(marks, place, 1)
    np.add.at(marks, place + passages.size[window], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(marks) > 0).astype(np.int8), [0]])))
    hit_owner = np.searchsorted(starts, edges[::2], side="right") - 1
    text_of = lambda at: np.searchsorted(starts, at, side="right") - 1
    found = np.unique(text_of(place) * len(passages.query) + window)
    of, begin = passages.places(found % len(passages.query))
    pairs = np.unique((found // len(passages.query))[of] * len(passages.ids) + passages.item[begin])
    order = np.lexsort([-longest_at, length])
    best = dict(zip(text_of(longest_at[order]).tolist(), zip(length[order].tolist(), longest_at[order].tolist())))

    hits: dict[int, list[int]] = {}
    for i, a, b in zip(hit_owner.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        hits.setdefault(i, []).extend((a - int(starts[i]), b - int(starts[i])))
    items: dict[int, set[str]] = {}
    for i, k in zip((pairs // len(passages.ids)).tolist(), (pairs % len(passages.ids)).tolist()):
        if passages.ids[k] is not None:
            items.setdefault(i, set()).add(passages.ids[k])
    rows = []
    for i, n in enumerate(sizes.tolist()):
        length_, at = best.get(i, (0, -1))
        rows.append((n, hits.get(i, []), sorted(items.get(i, ())), length_, at - int(starts[i]) if at >= 0 else -1))
    return rows


def merged_spans(one: list[int], other: list[int]) -> list[int]:
    """Union of two lists of spans, each written as start, end, start, end and so on."""
    out: list[int] = []
    for start, end in sorted([*zip(one[::2], one[1::2]), *zip(other[::2], other[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 32_000_000
) -> DataFrame:
    """The documents with a struct column ``matches`` (see ``MATCHES``).

    Words are compared in lower case (A-Z) and without punctuation.  An item matches
    where ``window`` of its words in a row occur, or all of its words if it has
    fewer.  ``hits`` holds the word spans covered by matches (start, end, ...),
    ``items`` the ids of matching items in string order, ``longest`` and
    ``longest_at`` the length and first word of the longest verbatim match (0 and -1
    without one).  Null and empty texts have no words; items without words match
    nothing; an item without id marks its words but is not listed.

    The benchmark is sent to the executors in blocks of about ``block_chars``
    characters.  With more than one block the documents are read through once per block.
    """
    shared_root(documents.sparkSession)
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    found = documents.withColumn("matches", F.lit(None).cast(MATCHES))
    for block in range(blocks):
        rows = (
            benchmark.where(F.coalesce(F.pmod(F.xxhash64("text"), F.lit(blocks)), F.lit(0)) == block)
            .select(F.col("item_id").cast("string").alias("id"), "text")
            .toPandas()
        )
        ids = [None if pd.isna(i) else i for i in rows["id"]]
        sent = documents.sparkSession.sparkContext.broadcast(Passages.build(ids, list(rows["text"]), window))

        @F.pandas_udf(MATCHES)
        def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            out = []
            for start, end in slices(texts):
                out += match_shard(texts.iloc[start:end], sent.value)
            if before["n_words"].notna().any():
                for i, (old, new) in enumerate(zip(before.itertuples(index=False), out)):
                    longest = max((new[3], -new[4]), (old.longest, -old.longest_at))
                    out[i] = (
                        new[0],
                        merged_spans(list(old.hits), new[1]),
                        sorted({*old.items, *new[2]}),
                        int(longest[0]),
                        int(-longest[1]),
                    )
            return pd.DataFrame(out, columns=MATCHES.names)

        found = found.withColumn("matches", match("text", "matches"))
        if block + 1 < blocks:
            found = found.checkpoint()
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no passage of the benchmark occurs."""
    whole = documents.select("text", F.struct("*").alias("document"))
    return benchmark_matches(whole, benchmark, window).where(F.size("matches.hits") == 0).select("document.*")
