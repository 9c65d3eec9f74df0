"""Language-model scores from a class-based bigram model (Brown clustering).

Words are assigned to classes by the exchange algorithm.  The probability of a word is
then P(class | class before) * P(word | class), which needs far fewer counts than a word
bigram model.

Every training word gets a class of its own.  The most frequent words are exchanged one
after another, with all other words grouped by their last byte.  Then each of the other
words moves to the class that fits its own neighbours best, in a distributed step.  Only
words that training never saw take the class of their last byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import WHITE_SPACE, hash_texts, slices
from salesmart.workspace import shared_root

END = np.uint64(0)
KEPT_COUNTS = 2_000_000


def token_stream(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes and last bytes of the tokens of many texts, and where each text ends.

    Tokens are the words between white space in lower case (A-Z), then one end token.
    """
    for start, end in slices(texts):
        hashes, lasts, bounds = hash_texts(texts.iloc[start:end], WHITE_SPACE)
        yield np.insert(hashes, bounds[1:], END), np.insert(lasts, bounds[1:], 0), bounds[1:] + np.arange(1, end - start + 1)


def counted(keys_of: Callable[[pd.Series], Iterator[np.ndarray]]) -> Callable:
    """A mapInPandas function that counts equal keys of all texts of a task (key, n).

    Counts are merged in memory and handed on whenever there are very many of them.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for found in keys_of(batch["text"]):
                new, n = np.unique(found, return_counts=True)
                keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
                if len(keys) > KEPT_COUNTS:
                    yield pd.DataFrame({"key": keys, "n": counts})
                    keys, counts = keys[:0], counts[:0]
        yield pd.DataFrame({"key": keys, "n": counts})

    return count


def count_keys(texts: DataFrame, keys_of: Callable[[pd.Series], Iterator[np.ndarray]]) -> DataFrame:
    return (
        texts.select("text").mapInPandas(counted(keys_of), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    )


def with_last_byte(hashes: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Word keys whose lowest byte is the word's last byte."""
    return ((hashes << np.uint64(8)) | lasts.astype(np.uint64)).view(np.int64)


def word_keys(texts: pd.Series) -> Iterator[np.ndarray]:
    for hashes, lasts, _ in token_stream(texts):
        yield with_last_byte(hashes, lasts)


@dataclass
class Lexicon:
    """Counts and labels of the frequent words (sorted by key), and a label by last byte for all others."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    groups: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label of each word, and its count: -1 for words that are not among the frequent ones."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.labels[at], self.groups[keys & 0xFF]), np.where(known, self.counts[at], -1)


def exchange(
    left: np.ndarray, right: np.ndarray, classes: np.ndarray, between: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """One round of the exchange algorithm: each item moves to the class that fits it best.

    ``left`` and ``right`` hold how often each item follows and precedes each class,
    ``between`` how often classes follow one another.  The gain of a move is the
    change in the log-likelihood of the class bigram model.
    """
    size = len(between)
    classes, between = classes.copy(), between.astype(np.float64).copy()
    log_sum = lambda x: x * np.log(np.maximum(x, 1e-12))
    for item in order:
        before, after, own = left[item], right[item], classes[item]
        between[:, own] -= before
        between[own, :] -= after
        np.maximum(between, 0, out=between)
        columns = log_sum(between + before[:, None]) - log_sum(between)
        rows = log_sum(between + after[None, :]) - log_sum(between)
        follows, precedes = between.sum(axis=0), between.sum(axis=1)
        gain = (
            columns.sum(axis=0)
            + rows.sum(axis=1)
            - log_sum(follows + before.sum())
            + log_sum(follows)
            - log_sum(precedes + after.sum())
            + log_sum(precedes)
        )
        best = int(np.argmax(gain)) if size else own
        classes[item] = best
        between[:, best] += before
        between[best, :] += after
    return classes


def words_in_context(documents: DataFrame, items: Lexicon, classes: np.ndarray, class_count: int) -> DataFrame:
    """How often each word outside the items of their own follows and precedes each class: (key, context, n).

    Contexts are the class before, and ``class_count`` plus the class after.
    """
    sent = documents.sparkSession.sparkContext.broadcast((items, classes))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, classes = sent.value
        for batch in batches:
            for hashes, lasts, _ in token_stream(batch["text"]):
                keys = with_last_byte(hashes, lasts)
                found, counts = items.look_up(keys)
                # the end token has an item of its own, so a grouped word always has a next token
                at = np.flatnonzero(counts < 0)
                here = classes[found]
                before = np.where(at > 0, here[at - 1], here[-1])
                types, place = np.unique(keys[at], return_inverse=True)
                codes = np.concatenate([place * 2 * class_count + before, (place * 2 + 1) * class_count + here[at + 1]])
                codes, n = np.unique(codes, return_counts=True)
                yield pd.DataFrame({"key": types[codes // (2 * class_count)], "context": codes % (2 * class_count), "n": n})

    return (
        documents.select("text").mapInPandas(count, "key long, context long, n long").groupBy("key", "context").agg(F.sum("n").alias("n"))
    )


def best_classes(
    keys: np.ndarray, seen: list[np.ndarray], groups: np.ndarray, between: np.ndarray, prior_weight: float
) -> np.ndarray:
    """The class under which each word's neighbours are most probable, once the word is taken out of its group's class.

    ``seen`` holds n * 2 * classes + context for every context of a word.  Probabilities
    are smoothed like the model's own; without that all rare words would flock to empty classes.
    """
    size = len(between)
    sizes = np.array([len(s) for s in seen])
    begins, word = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(seen)), sizes)
    n, context = np.divmod(np.concatenate(seen), 2 * size)
    own = groups[keys & 0xFF]
    table = np.concatenate([between, between.T])
    around = table[context]
    around[np.arange(len(n)), own[word]] -= n
    share = (table.sum(axis=1) + 1) / (between.sum() + size)
    fit = np.add.reduceat(n[:, None] * np.log(np.maximum(around, 0) + prior_weight * share[context][:, None]), begins)
    total = np.add.reduceat(n, begins) / 2
    for side in (between.sum(axis=0), between.sum(axis=1)):
        others = np.tile(side, (len(keys), 1))
        others[np.arange(len(keys)), own] -= total
        fit -= total[:, None] * np.log(np.maximum(others, 0) + prior_weight)
    return fit.argmax(axis=1)


def class_pairs(documents: DataFrame, lexicon: Lexicon, rest: DataFrame, class_count: int) -> np.ndarray:
    """How often classes follow one another, by the own class of every training word."""
    sent = documents.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(class_count**2, np.int64)
        for batch in batches:
            for hashes, lasts, _ in token_stream(batch["text"]):
                keys = with_last_byte(hashes, lasts)
                here, counts = sent.value.look_up(keys)
                here = np.where(counts >= 0, here, -1)
                before, key_before = np.roll(here, 1), np.roll(keys, 1)
                known = (here >= 0) & (before >= 0)
                total += np.bincount(before[known] * class_count + here[known], minlength=class_count**2)
                yield pd.DataFrame({"a": before, "a_key": key_before, "b": here, "b_key": keys, "n": 1})[~known]
        a, b = np.divmod(np.arange(class_count**2), class_count)
        yield pd.DataFrame({"a": a, "a_key": 0, "b": b, "b_key": 0, "n": total})[total > 0]

    pairs = documents.select("text").mapInPandas(count, "a int, a_key long, b int, b_key long, n long").checkpoint()
    for side in ("a", "b"):
        given = rest.select(F.col("key").alias(f"{side}_key"), F.col("class").alias("_class"))
        joined = pairs.where(F.col(side) < 0).join(given, f"{side}_key").withColumn(side, F.col("_class"))
        pairs = pairs.where(F.col(side) >= 0).unionByName(joined.select(pairs.columns))
    between = np.zeros((class_count, class_count))
    for row in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        between[row["a"], row["b"]] = row["n"]
    return between


@dataclass
class BrownModel:
    """A fitted model; ``words`` has (key, n, class) of every training word outside the lexicon."""

    lexicon: Lexicon
    words: DataFrame
    tokens: int
    types: int
    transition: np.ndarray
    class_size: np.ndarray

    def score(self, documents: DataFrame, columns: list[Column]) -> DataFrame:
        """``columns`` of every document with its token counts and log10 probabilities.

        Adds n_tokens, n_known (tokens seen in training), base_score (unigram model with
        add-one smoothing) and score (class model).  A null or empty text is a single
        end token.
        """
        spark = documents.sparkSession
        sent = spark.sparkContext.broadcast((self.lexicon, self.transition, self.class_size))
        class_count = len(self.transition)

        @F.pandas_udf(
            "n_tokens long, n_known long, counted double, score double, rare array<long>, before array<int>, after array<int>"
        )
        def parts(texts: pd.Series) -> pd.DataFrame:
            lexicon, transition, class_size = sent.value
            out = []
            for hashes, lasts, ends in token_stream(texts):
                keys = with_last_byte(hashes, lasts)
                here, counts = lexicon.look_up(keys)
                known = counts >= 0
                # the token before the first one is an end token, like the last one
                before, known_before = np.roll(here, 1), np.roll(known, 1)
                logs = np.where(known, np.log10(np.maximum(counts, 0) + 1.0), 0.0)
                score = np.where(known, logs - class_size[here], 0.0)
                score += np.where(known & known_before, transition[before, here], 0.0)
                begins = np.concatenate([[0], ends[:-1]])
                sums = [np.add.reduceat(x, begins) for x in (known.astype(np.int64), logs, score)]
                rare = np.flatnonzero(~known)
                around = (
                    keys[rare],
                    np.where(known_before[rare], before[rare], -1),
                    np.where(known[rare + 1], here[rare + 1], -1),
                )
                bounds = np.searchsorted(rare, np.append(begins, len(keys)))
                for i, row in enumerate(zip(ends - begins, *sums)):
                    out.append((*row, *(x[bounds[i] : bounds[i + 1]] for x in around)))
            return pd.DataFrame(out, columns=["n_tokens", "n_known", "counted", "score", "rare", "before", "after"])

        @F.pandas_udf("double")
        def rare_score(rare: pd.Series, before: pd.Series, after: pd.Series, places: pd.Series) -> pd.Series:
            """Class part of the score of rare words; ``places`` has place * classes + class of those seen in training."""
            lexicon, transition, class_size = sent.value
            flat = lambda lists: np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
            sizes = rare.str.len().to_numpy(np.int64)
            here = lexicon.groups[flat(rare) & 0xFF]
            place, own = np.divmod(flat(places), class_count)
            here[place + np.repeat(np.cumsum(sizes) - sizes, places.str.len().to_numpy(np.int64))] = own
            before, after = flat(before), flat(after)
            score = transition[np.where(before >= 0, before, np.roll(here, 1)), here] - class_size[here]
            score += np.where(after >= 0, transition[here, after], 0.0)
            return pd.Series(np.bincount(np.repeat(np.arange(len(sizes)), sizes), score, minlength=len(sizes)), index=rare.index)

        scored = (
            documents.select(*columns, parts(F.col("text")).alias("_parts"))
            .checkpoint()
            .withColumn("_row", F.monotonically_increasing_id())
        )
        rare = (
            scored.select("_row", F.posexplode("_parts.rare").alias("place", "key"))
            .join(self.words, "key")
            .groupBy("_row")
            .agg(
                F.count(F.lit(1)).alias("_known"),
                F.sum(F.log10(F.col("n") + 1.0)).alias("_logs"),
                F.collect_list(F.col("place").cast("long") * class_count + F.col("class")).alias("_places"),
            )
        )
        logs = F.coalesce("_logs", F.lit(0.0))
        places = F.coalesce("_places", F.array().cast("array<long>"))
        names = scored.columns[: len(columns)]
        return scored.join(rare, "_row", "left").select(
            *names,
            F.col("_parts.n_tokens").alias("n_tokens"),
            (F.col("_parts.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            (F.col("_parts.counted") + logs - F.col("_parts.n_tokens") * float(np.log10(self.tokens + self.types + 1))).alias(
                "base_score"
            ),
            (
                F.col("_parts.score") + logs + rare_score(F.col("_parts.rare"), F.col("_parts.before"), F.col("_parts.after"), places)
            ).alias("score"),
        )


def fit_brown(
    documents: DataFrame,
    class_count: int = 64,
    own_items: int = 4096,
    frequent_words: int = 1 << 18,
    rounds: int = 5,
    prior_weight: float = 20.0,
) -> BrownModel:
    """Count all words and word pairs of ``documents`` and cluster the words.

    ``own_items`` words are exchanged one after another, all others in one distributed
    step.  ``frequent_words`` bounds the table of counts and classes sent to the executors;
    those of all other words stay in Spark and are joined where they occur, so neither
    setting leaves out a word.
    """
    shared_root(documents.sparkSession)
    spark = documents.sparkSession
    words = count_keys(documents, word_keys).checkpoint()
    steps = words.groupBy(F.floor(F.log2("n") * 16).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens")
    ).collect()
    types, tokens = sum(r["types"] for r in steps), sum(r["tokens"] for r in steps)
    least, frequent = 1 << 30, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        if frequent + row["types"] > frequent_words:
            break
        least, frequent = row["step"], frequent + row["types"]
    is_frequent = F.floor(F.log2("n") * 16) >= least
    # the end token always comes first, with an item of its own
    is_frequent = is_frequent | (F.col("key") == 0)
    head = words.where(is_frequent).toPandas()
    if not len(head):
        head = pd.DataFrame({"key": [0], "n": [0]})
    head = head.assign(word=head["key"] != 0).sort_values(["word", "n", "key"], ascending=[True, False, True])
    head = head.head(own_items)
    keys, counts = head["key"].to_numpy(np.int64), head["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    items = Lexicon(keys[order], counts[order], order, own_items + np.arange(256))
    size = own_items + 256

    sent = spark.sparkContext.broadcast(items)

    def item_pairs(texts: pd.Series) -> Iterator[np.ndarray]:
        end_item = sent.value.look_up(np.zeros(1, np.int64))[0][0]
        for hashes, lasts, _ in token_stream(texts):
            found = sent.value.look_up(with_last_byte(hashes, lasts))[0]
            yield np.concatenate([[end_item], found[:-1]]) * size + found

    pairs = (
        count_keys(documents, item_pairs)
        .select(F.floor(F.col("key") / size).cast("int").alias("a"), (F.col("key") % size).cast("int").alias("b"), "n")
        .checkpoint()
    )

    classes = np.arange(size) % class_count
    for round_ in range(rounds + 1):
        of = F.broadcast(spark.createDataFrame(pd.DataFrame({"item": np.arange(size), "class": classes})))
        contexts = []
        for item, other in (("b", "a"), ("a", "b")):
            summed = (
                pairs.join(of, pairs[other] == of["item"]).groupBy(F.col(item).alias("at"), "class").agg(F.sum("n").alias("n"))
            ).toPandas()
            table = np.zeros((size, class_count))
            table[summed["at"].to_numpy(int), summed["class"].to_numpy(int)] = summed["n"].to_numpy(float)
            contexts.append(table)
        left, right = contexts
        between = np.zeros((class_count, class_count))
        np.add.at(between, classes, right)
        if round_ < rounds:
            by_count = np.argsort(-left.sum(axis=1), kind="stable")
            classes = exchange(left, right, classes, between, by_count[left.sum(axis=1)[by_count] > 0])

    width = 2 * class_count
    groups = classes[own_items:]
    sent_between = spark.sparkContext.broadcast((groups, between, prior_weight))

    @F.pandas_udf("int")
    def best_class(keys: pd.Series, seen: pd.Series) -> pd.Series:
        found = [
            best_classes(keys.iloc[at : at + 500].to_numpy(), seen.iloc[at : at + 500].to_list(), *sent_between.value)
            for at in range(0, len(keys), 500)
        ]
        return pd.Series(np.concatenate(found), index=keys.index)

    placed = (
        words_in_context(documents, items, classes, class_count)
        .groupBy("key")
        .agg((F.sum("n") / 2).cast("long").alias("n"), F.collect_list(F.col("n") * width + F.col("context")).alias("seen"))
        .select("key", "n", best_class(F.col("key"), F.col("seen")).alias("class"))
        .checkpoint()
    )
    frequent_rest = placed.where(is_frequent).toPandas()
    keys = np.concatenate([keys, frequent_rest["key"].to_numpy(np.int64)])
    counts = np.concatenate([counts, frequent_rest["n"].to_numpy(np.int64)])
    labels = np.concatenate([classes[: len(head)], frequent_rest["class"].to_numpy(np.int64)])
    order = np.argsort(keys)
    lexicon = Lexicon(keys[order], counts[order], labels[order], groups)
    rest = placed.where(~is_frequent)
    between = class_pairs(documents, lexicon, rest, class_count)

    share = (between.sum(axis=0) + 1) / (between.sum(axis=0) + 1).sum()
    transition = np.log10((between + prior_weight * share) / (between.sum(axis=1, keepdims=True) + prior_weight))
    # every word counts once more than it was seen, and unseen words count once for each last byte
    class_size = np.bincount(labels, counts + 1.0, minlength=class_count) + np.bincount(groups, minlength=class_count)
    for row in rest.groupBy("class").agg(F.sum(F.col("n") + 1).alias("size")).collect():
        class_size[row["class"]] += row["size"]
    return BrownModel(lexicon, rest, tokens, types, transition, np.log10(np.maximum(class_size, 1)))
