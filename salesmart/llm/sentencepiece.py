"""SentencePiece encoding and decoding with a batched numpy Viterbi search.

Distinct words of equal length advance together, one character at a time.  At each
place the hashes of all substrings that end there are looked up among the sorted
hashes of the vocabulary, and the best way to reach the place is kept as a
backpointer.

Unigram models give each piece a score and the best path has the largest sum.  Byte
pair encoding (BPE) models are defined by merges instead: text is merged pair by pair,
best pair first.  A sequence of pieces is the result of those merges exactly when every
two neighbours, merged on their own, stay as they are.  So for BPE the search follows
only such transitions, and a single path is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from salesmart.llm.words import slices

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
NONE = np.float32(-np.inf)
KEPT_UNITS = 500_000
# Longer runs without a space are cut where no piece can lie across.
LONG_UNIT = 16

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_BACK = np.uint64(pow(_BASE, -1, 2**64))


def code_points(texts: list[str]) -> np.ndarray:
    """Matrix of code points of equally long strings, as uint64."""
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return flat.reshape(len(texts), -1).astype(np.uint64)


def running_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row; differences give the hashes of substrings."""
    mixed = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(codes.shape[1], _STEP)]), dtype=np.uint64)
    sums = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    np.cumsum(mixed * powers[:-1], axis=1, out=sums[:, 1:])
    return sums


class HashLookup:
    """Values by 64-bit key: sorted keys behind a table of bits that turns most misses away."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], values[order], missing
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.slots(keys)] = True

    @staticmethod
    def slots(keys: np.ndarray) -> np.ndarray:
        return ((keys * _STEP) >> np.uint64(42)).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), self.missing, dtype=self.values.dtype)
        maybe = np.flatnonzero(self.seen[self.slots(keys)])
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        hit = self.keys[at] == wanted
        found[maybe[hit]] = self.values[at[hit]]
        return found


def neighbour_codes(text: str) -> np.ndarray:
    """One number for every two characters that stand side by side."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    return codes[:-1] << 21 | codes[1:]


@dataclass
class PieceModel:
    """Vocabulary of a SentencePiece model, laid out for batched search."""

    kind: int
    pieces: list[str]
    types: np.ndarray
    scores: np.ndarray
    unknown: int
    byte_ids: list[int]
    dummy_prefix: bool
    by_hash: HashLookup = field(init=False)
    longest: int = field(init=False)
    neighbours: np.ndarray = field(init=False)
    by_pair: HashLookup = field(init=False)
    merge_scores: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    last: np.ndarray = field(init=False)
    pair_seen: np.ndarray | None = None
    pair_apart: np.ndarray | None = None

    @staticmethod
    def load(path: str) -> "PieceModel":
        """Read a ``.model`` file.  Models that rewrite characters first are not supported."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        types = np.array([p.type for p in proto.pieces])
        bytes_ = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        return PieceModel(
            proto.trainer_spec.model_type,
            [p.piece for p in proto.pieces],
            types,
            np.array([p.score for p in proto.pieces], dtype=np.float32),
            int(np.flatnonzero(types == 2)[0]),
            [bytes_[f"<0x{b:02X}>"] for b in range(256)] if len(bytes_) == 256 else [],
            rules.add_dummy_prefix,
        )

    def __post_init__(self) -> None:
        ids = {self.pieces[i]: int(i) for i in np.flatnonzero(self.types == NORMAL)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
            raise ValueError("pieces that run over a word's end are not supported")
        if self.kind == BPE:
            ids = self._merge_histories(ids)
        hashes, numbers, neighbours = [], [], []
        for size in {len(p) for p in ids}:
            same = [p for p in ids if len(p) == size]
            neighbours.append(neighbour_codes("".join(same)).reshape(-1)[np.arange(1, size * len(same)) % size > 0])
            hashes.append(running_hashes(code_points(same))[:, -1])
            numbers += [ids[p] for p in same]
        self.by_hash = HashLookup(np.concatenate(hashes), np.array(numbers, dtype=np.int64), -1)
        self.longest = max(map(len, ids))
        self.neighbours = np.unique(np.concatenate(neighbours))

    def _merge_histories(self, ids: dict[str, int]) -> dict[str, int]:
        """How each piece comes about: the score of every merge and the outer parts after it.

        Returns the pieces that merging can produce at all.
        """
        merged = {
            (ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }
        width = max(map(len, ids))
        self.merge_scores = np.full((len(self.pieces), width), NONE, dtype=np.float32)
        self.first = np.zeros((len(self.pieces), width), dtype=np.int64)
        self.last = np.zeros((len(self.pieces), width), dtype=np.int64)
        reachable = {}
        for piece, number in ids.items():
            parts = [ids.get(c, self.unknown) for c in piece]
            step = 0
            while True:
                self.first[number, step], self.last[number, step] = parts[0], parts[-1]
                options = [
                    (-self.scores[m], k, m) for k, pair in enumerate(zip(parts, parts[1:])) if (m := merged.get(pair))
                ]
                if not options:
                    break
                score, k, result = min(options)
                self.merge_scores[number, step] = -score
                parts[k : k + 2] = [result]
                step += 1
            if parts == [number]:
                reachable[piece] = number
        self.first[self.unknown], self.last[self.unknown] = self.unknown, self.unknown
        pairs = np.array([a * len(self.pieces) + b for a, b in merged], dtype=np.uint64)
        self.by_pair = HashLookup(pairs, self.scores[list(merged.values())], NONE)
        return reachable

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of two BPE pieces gives these two pieces again.

        Each pair's answer is kept in the slot of its hash until another pair takes it.
        """
        if self.pair_seen is None:
            self.pair_seen, self.pair_apart = np.full(1 << 22, -1, dtype=np.int64), np.zeros(1 << 22, dtype=bool)
        pair = left * len(self.pieces) + right
        slot = HashLookup.slots(pair.view(np.uint64))
        apart = self.pair_apart[slot]
        new = np.flatnonzero(self.pair_seen[slot] != pair)
        if len(new):
            distinct, where = np.unique(pair[new], return_inverse=True)
            answers = self._replay(distinct // len(self.pieces), distinct % len(self.pieces))
            apart[new] = answers[where]
            # of pairs that share a slot, the one written last stays, with its own answer
            slot = HashLookup.slots(distinct.view(np.uint64))
            self.pair_seen[slot] = distinct
            kept = self.pair_seen[slot] == distinct
            self.pair_apart[slot[kept]] = answers[kept]
        return apart

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The answers of ``stay_apart``, worked out.

        Replays the merges of both pieces, best first and leftmost among equals, and
        looks for a merge across their border that comes before them.
        """
        apart = np.ones(len(left), dtype=bool)
        i, j = np.zeros(len(left), dtype=np.int64), np.zeros(len(left), dtype=np.int64)
        open_ = np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            next_left, next_right = self.merge_scores[a, i[open_]], self.merge_scores[b, j[open_]]
            pair = self.last[a, i[open_]] * len(self.pieces) + self.first[b, j[open_]]
            across = self.by_pair.get(pair.view(np.uint64))
            joined = (across > next_left) & (across >= next_right)
            apart[open_[joined]] = False
            go_on = ~joined & ((next_left > NONE) | (next_right > NONE))
            by_left = next_left >= next_right
            i[open_[go_on & by_left]] += 1
            j[open_[go_on & ~by_left]] += 1
            open_ = open_[go_on]
        return apart

    def search(self, words: list[str]) -> list[bytes]:
        """Piece ids (as packed int32) of words of equal length.

        Characters without a piece become bytes or unknown.
        """
        codes = code_points(words)
        rows, size = codes.shape
        sums = np.ascontiguousarray(running_hashes(codes).T)
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BACK)]), dtype=np.uint64)
        best = np.zeros((size + 1, rows))
        piece = np.full((size + 1, rows), self.unknown, dtype=np.int64)
        start = np.zeros((size + 1, rows), dtype=np.int32)
        strange = float(self.scores.min()) - 10
        for end in range(1, size + 1):
            first = max(0, end - self.longest)
            hashes = (sums[end] - sums[first:end]) * back[first:end, None]
            number = self.by_hash.get(hashes.ravel()).reshape(hashes.shape)
            possible = number >= 0
            possible[-1] = True
            begin, row = np.nonzero(possible)
            found = number[begin, row]
            begin_at = begin + first
            total = np.full(number.shape, -np.inf)
            if self.kind == BPE:
                apart = self.stay_apart(piece[begin_at, row], np.where(found >= 0, found, self.unknown))
                total[begin, row] = np.where(apart | (begin_at == 0), 0, -np.inf)
            else:
                total[begin, row] = best[begin_at, row] + np.where(found >= 0, self.scores[found], strange)
            choice = total.argmax(axis=0)
            number = number[choice, np.arange(rows)]
            best[end] = total[choice, np.arange(rows)]
            piece[end] = np.where(number >= 0, number, self.unknown)
            start[end] = choice + first
        return self._paths(words, piece, start)

    def _paths(self, words: list[str], piece: np.ndarray, start: np.ndarray) -> list[bytes]:
        """Follow the backpointers of all words together, from their ends."""
        every, end = np.arange(len(words)), np.full(len(words), len(piece) - 1)
        steps = []
        while end.any():
            steps.append(np.where(end > 0, piece[end, every], -1).astype(np.int32))
            end = start[end, every]
        paths = np.stack(steps[::-1], axis=1)
        packed, width = paths.tobytes(), 4 * len(steps)
        sizes = 4 * np.count_nonzero(paths >= 0, axis=1)
        stops = width * (every + 1)
        found = [packed[a:b] for a, b in zip((stops - sizes).tolist(), stops.tolist())]
        for row in np.flatnonzero((paths == self.unknown).any(axis=1)).tolist():
            numbers, at = [], len(piece) - 1
            while at:
                number = int(piece[at, row])
                numbers += self._spelled(words[row][at - 1])[::-1] if number == self.unknown else [number]
                at = int(start[at, row])
            found[row] = np.array(numbers[::-1], dtype=np.int32).tobytes()
        return found

    def _spelled(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]

    def cut(self, unit: str) -> list[str]:
        """Parts of a long unit that can be encoded alone: no piece holds the two characters at a cut."""
        pairs = neighbour_codes(unit)
        if not len(self.neighbours):
            return list(unit)
        place = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        cuts = [0, *(np.flatnonzero(self.neighbours[place] != pairs) + 1).tolist(), len(unit)]
        return [unit[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Piece ids of distinct words as packed int32, searched in groups of equal length."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(len(word), []).append(word)
        found = {}
        for size, group in by_size.items():
            rows = max(1, 2_000_000 // (size + 1))
            for at in range(0, len(group), rows):
                part = group[at : at + rows]
                found.update(zip(part, self.search(part)))
        return found

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[np.ndarray]:
        """Piece ids of each text.  ``known`` keeps up to ``KEPT_UNITS`` words between calls."""
        prefix = SPACE if self.dummy_prefix else ""
        units = [UNIT.findall(prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        for i, text in enumerate(units):
            if text and max(map(len, text)) > LONG_UNIT:
                units[i] = [part for unit in text for part in (self.cut(unit) if len(unit) > LONG_UNIT else (unit,))]
        new = self.encode_words(set().union(*units).difference(known))
        known.update(new)
        found = [np.frombuffer(b"".join(map(known.__getitem__, text)), dtype=np.int32) for text in units]
        if len(known) > KEPT_UNITS:
            for unit in new:
                del known[unit]
        return found

    def decode(self, ids: np.ndarray, spelled: list[bytes]) -> str:
        """Text of piece ids; ``spelled`` comes from ``spelling``."""
        text = b"".join(map(spelled.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text

    def spelling(self) -> list[bytes]:
        """UTF-8 bytes that each piece stands for; control pieces stand for nothing."""
        plain = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), BYTE: lambda p: bytes([int(p[3:5], 16)])}
        unknown = {2: lambda p: " ⁇ ".encode()}
        return [(plain | unknown).get(int(t), lambda p: b"")(p) for p, t in zip(self.pieces, self.types)]


def encoded_rows(model: PieceModel, texts: pd.Series, known: dict[str, bytes]) -> list[np.ndarray]:
    found = []
    for start, end in slices(texts):
        found += model.encode([t if isinstance(t, str) else None for t in texts.iloc[start:end]], known)
    return found


def int_lists(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow array of int lists, without a Python object for each number."""
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))


@dataclass
class PieceCodec:
    """Column functions for one model, which is sent to the executors once.

    Null and empty texts have no pieces; no pieces decode to an empty text.  Decoding
    gives the text back exactly, but for U+2581, which stands for a space in the
    vocabulary, and for characters unknown to a model without byte pieces.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.model = self.spark.sparkContext.broadcast(PieceModel.load(self.path))

    def encode(self, text: Column) -> Column:
        """Piece ids of each text, as an array of int."""
        sent, known = self.model, {}

        @F.arrow_udf("array<int>")
        def pieces(texts: pa.Array) -> pa.Array:
            return int_lists(encoded_rows(sent.value, texts.to_pandas(), known))

        return pieces(text)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``pieces`` and ``restored``: whether decoding them gives the text back."""
        sent, known = self.model, {}

        @F.arrow_udf("pieces array<int>, restored boolean")
        def both(texts: pa.Array) -> pa.Array:
            model, series = sent.value, texts.to_pandas()
            rows, spelled = encoded_rows(model, series, known), model.spelling()
            restored = [model.decode(ids, spelled) == (text or "") for ids, text in zip(rows, series)]
            return pa.StructArray.from_arrays([int_lists(rows), pa.array(restored, pa.bool_())], ["pieces", "restored"])

        return both(text)

    def decode(self, ids: Column) -> Column:
        sent = self.model

        @F.pandas_udf("string")
        def text(rows: pd.Series) -> pd.Series:
            spelled = sent.value.spelling()
            decode = lambda ids: "" if ids is None else sent.value.decode(ids, spelled)
            return pd.Series([decode(ids) for ids in rows], index=rows.index, dtype=object)

        return text(ids)
