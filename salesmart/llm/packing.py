"""Packing tokenised documents into training sequences of a fixed length.

``token_pieces`` turns every document into token ids, ends it with a separator and cuts
it into pieces of at most one sequence.  ``pack_pieces`` places the pieces: first-fit
decreasing in random groups, so that each group is packed in its own task and the work
grows in proportion to the corpus.  A tournament tree over the sequences of a group
holds the most free room below each node, so the first sequence with enough room is
found in as many steps as the tree is high.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from salesmart.workspace import shared_root

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

ID_BYTES = 4


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of a byte-level BPE file, equal to those of the ``tokenizers`` library.

    Where ids follow the order of merges, ``tiktoken`` computes the same ids several
    times faster.  Other files, and white space too long for its pattern search, go
    through ``tokenizers`` itself.
    """

    def __init__(self, spec: str):
        self.slow = Tokenizer.from_str(spec)
        self.fast = None
        told = json.loads(spec)
        model, splitter = told["model"], told.get("pre_tokenizer") or {}
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        ids = [model["vocab"].get(m) for m in merged]
        plain = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        )
        if plain and not told.get("normalizer") and None not in ids and ids == sorted(ids):
            letters = byte_letters()
            ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
            self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # white space beyond what the pattern search can hold
                pass
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def tokenizer(spec: str) -> ByteTokenizer:
    return ByteTokenizer(spec)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", capacity: int = 1024, separator: int = 0
) -> DataFrame:
    """Pieces of every document: its id, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    A document is the ids of its ``text`` followed by ``separator``; a null or empty text
    is the separator alone.  It is cut at each multiple of ``capacity``.  ``ids`` holds
    four little-endian bytes a token; ``start`` counts the document's tokens before the
    piece and ``doc_tokens`` all of them.  Repeated rows are documents of their own.
    Columns other than the id and the text are left behind.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], dtype="<u4").tobytes()

    @F.arrow_udf("binary")
    def token_bytes(texts: pa.Array) -> pa.Array:
        encode = tokenizer(sent.value).encode
        return pa.array([encode(t.as_py() or "").astype("<u4").tobytes() + end for t in texts], pa.binary())

    step = capacity * ID_BYTES
    encoded = documents.select(F.col(id_column), token_bytes(F.col("text")).alias("ids"))
    cut = F.transform(
        F.sequence(F.lit(0), F.length("ids") - 1, F.lit(step)),
        lambda at: F.struct(at.alias("at"), F.substr("ids", at + 1, F.lit(step)).alias("ids")),
    )
    pieces = encoded.select(id_column, (F.length("ids") / ID_BYTES).cast("long").alias("doc_tokens"), F.explode(cut).alias("piece"))
    return pieces.select(
        id_column,
        (F.col("piece.at") / ID_BYTES).cast("long").alias("start"),
        (F.length("piece.ids") / ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        F.col("piece.ids").alias("ids"),
    )


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the tokens in that sequence before it.

    Node ``k`` of the tree has the children ``2k`` and ``2k + 1`` and holds the larger
    free room of both; the leaves are the sequences in order.
    """
    leaves = 1 << max(1, int(len(lengths)) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_pieces: int = 8192) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and its ``offset`` in that sequence.

    ``length`` must not exceed ``capacity``.  All other columns are carried along, so
    token ids can travel with their pieces or stay behind; columns already named
    ``sequence_id`` or ``offset`` are replaced.  Pieces are stored once, counted, and
    dealt at random to groups of about ``group_pieces``, whatever their document, so a
    very long document does not fill a group.  Each group leaves at most one sequence
    that is far from full.
    """
    shared_root(pieces.sparkSession)
    stored = pieces.drop("sequence_id", "offset").checkpoint()
    groups = math.ceil(stored.count() / group_pieces) or 1
    fields = [*stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        if lengths.max() > capacity:
            raise ValueError(f"a piece of {lengths.max()} tokens does not fit into {capacity}")
        sequence, offset = first_fit_decreasing(lengths, capacity)
        first = key[0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return stored.groupBy(dealt).applyInArrow(pack, T.StructType(fields))
