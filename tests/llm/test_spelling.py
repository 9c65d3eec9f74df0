"""Spelling variants against a comparison of all pairs of words, made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm.spelling import follow_forms, near_words, spelling_variants

DOCS = "doc_id long, text string, word string, n string"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    forms, result = {}, {}
    for word, n in words.items():
        close = [w for w in words if near(word, w)]
        best = min(close, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        result[word] = len(close)
    rows = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, form, root, n, result[word], words.get(form)))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    stems = ["".join(rng.choice(list("abcdeé"), 6 + i % 3)) for i in range(40)]
    texts = [None, "", " ".join(["É" + "a" * 2000] * 5)]
    for stem in stems:
        for times in (900, 130, 20, 5):
            texts.append(" ".join([stem.upper() if times == 20 else stem] * times))
            at = int(rng.integers(0, len(stem)))
            stem = [stem[:at] + stem[at + 1 :] + "xy", stem[:at] + "b" + stem[at:], stem[:at] + "z" + stem[at + 1 :]][times % 3]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, DOCS).repartition(3))
    got = [tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_variants(texts)
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("tile_words", [10, 4096])
def test_large_blocks_are_cut_into_tiles(spark, tile_words):
    """Words of few letters share their blocks; tiles must neither lose nor repeat a pair."""
    rng = np.random.default_rng(9)
    words = sorted({"".join(rng.choice(list("abc"), n)) for n in rng.integers(6, 9, 400)})
    table = spark.createDataFrame([(w, 1 + i % 7) for i, w in enumerate(words)], "word string, n long")
    got = {r.word: r for r in near_words(table, tile_words=tile_words, task_words=300).collect()}
    count = {w: 1 + i % 7 for i, w in enumerate(words)}
    for word in words:
        close = [w for w in words if near(word, w)]
        if close:
            best = min(close, key=lambda w: (-count[w], w))
            assert (got[word].n_near, got[word].form, got[word].form_n) == (len(close), best, count[best])
        else:
            assert word not in got


def test_chains_lead_to_their_end(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(37)], "word string, form string")
    assert {tuple(r) for r in follow_forms(links).select("word", "root").collect()} == {(str(i), "37") for i in range(37)}
