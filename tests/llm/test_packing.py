"""Packing against the tokenizer library and a plain first-fit search."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.packing import first_fit_decreasing, pack_pieces, token_pieces

DOCS = "doc_id long, text string, ids string, length string, sequence_id string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_first_fit(capacity):
    lengths = np.random.default_rng(capacity).integers(0, capacity + 1, 200)
    sequence, offset = first_fit_decreasing(lengths, capacity)
    filled = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((i for i, used in enumerate(filled) if used + lengths[piece] <= capacity), len(filled))
        filled += [0] if at == len(filled) else []
        assert (sequence[piece], offset[piece]) == (at, filled[at])
        filled[at] += lengths[piece]


def test_every_token_has_one_place(spark, path):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["one", "twö", "3", "\n\n", "  ", "中文", "it's", "<|endoftext|>"], n)) for n in rng.integers(1, 3000, 60)]
    texts += [None, "", " " * 1_000_000 + "x", "a" * 50_000, texts[0]]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts, 1)] + [(None, "null id", "x", "y", "z"), (4, texts[3], "x", "y", "z")]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    packed = pack_pieces(token_pieces(docs, path), group_pieces=100).collect()

    library = Tokenizer.from_file(path)
    expected = sorted((i or -1, *library.encode(t or "", add_special_tokens=False).ids, 0) for i, t, *_ in rows)
    documents, sequences = {}, {}
    for r in packed:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length <= 1024
        documents.setdefault((r.doc_id or -1, r.start), []).append((r.doc_tokens, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    whole = []
    for doc_id in {d for d, _ in documents}:
        pieces = [documents[key] for key in sorted(k for k in documents if k[0] == doc_id)]
        for copy in range(len(pieces[0])):
            ids = [i for piece in pieces for i in piece[copy][1]]
            assert pieces[0][copy][0] == len(ids)
            whole.append((doc_id, *ids))
    assert sorted(whole) == expected

    used = []
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        used.append(sum(n for _, n in places))
    assert max(used) <= 1024


def test_packing_leaves_little_room(spark):
    pieces = spark.range(20_000).select("id", (F.pmod(F.hash("id"), F.lit(1024)) + 1).alias("length"))
    used = pack_pieces(pieces).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    full, total = used.agg(F.count(F.lit(1)), F.sum("n")).first()
    assert total > 0.99 * 1024 * full


def test_empty_table_and_oversized_piece(spark, path):
    assert pack_pieces(token_pieces(spark.createDataFrame([], DOCS), path)).count() == 0
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(spark.createDataFrame([(1, 2000)], "id long, length long")).collect()
