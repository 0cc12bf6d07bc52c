"""Byte-level BPE: texts to token ids and back.

A text is split by the tokenizer's pattern and every piece is merged on its own.
Pieces met for the first time lie side by side in one buffer, as one linked list
of tokens, and are merged together. The queue of candidate merges has a bucket of
positions for every merge rank, and a two-level bitmap tells which buckets hold
any. The lowest set bit is the next rank to merge, so a buffer of n bytes costs
about n steps, however long its pieces are; entries whose pair changed meanwhile
are skipped.
"""

from __future__ import annotations

import base64
import functools
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contractions, words, numbers, punctuation and white space, each piece with its leading blank.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters of text that are split before their new pieces are merged together.
CHARACTERS_AT_ONCE = 1 << 18

# Pieces of a longer text that are looked up at once, and bytes of new pieces that are merged together.
PIECES_AT_ONCE = 1 << 16
MERGED_BYTES = 1 << 18

# Characters of known pieces beyond which a worker forgets them and starts anew.
REMEMBERED_CHARACTERS = 5_000_000

# Stands between pieces: no UTF-8 text holds this byte, so no merge reaches across it.
_BORDER = b"\xff"

# Single bits, as making them anew takes time.
_BITS = [1 << i for i in range(256)]


class BytePairTokenizer:
    """Encodes and decodes texts with the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.pieces = regex.compile(pattern).finditer
        self.ranks = ranks
        self.merges = {token: rank for token, rank in ranks.items() if len(token) > 1 and _BORDER not in token}
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.byte_pairs = np.full(1 << 16, -1, np.int32)  # rank of merging two bytes
        for token, rank in self.merges.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank, default=-1) + 1)), pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number
        self.piece_ids: list[bytes] = []  # by number: the piece's ids, as 32-bit integers
        self.known_characters = 0

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece: its adjacent tokens merge by lowest rank first, leftmost on ties."""
        text = _BORDER + _BORDER.join(pieces) + _BORDER
        codes = np.frombuffer(text, np.uint8).astype(np.int32)
        ids = self.byte_ids[codes].tolist()  # by first byte of a token; None once it is part of the one before
        end = list(range(1, len(text) + 1))  # of the token that starts here; also where the next one starts
        before = list(range(-1, len(text) - 1))  # start of the token before
        first = np.append(self.byte_pairs[codes[:-1] << 8 | codes[1:]], -1)
        pair = first.tolist()  # rank of this token merged with the next
        order = np.argsort(-first, kind="stable")[: np.count_nonzero(first >= 0)]
        starts = np.flatnonzero(np.diff(first[order], prepend=-1)).tolist()
        places: dict[int, list[int]] = {}  # by rank: where such a merge may start
        filled: dict[int, int] = {}  # by rank // 256: bitmap of the ranks that have places
        groups = 0  # bitmap of the groups in which any rank does
        order = order.tolist()
        for start, stop in zip(starts, starts[1:] + [len(order)]):
            rank = pair[order[start]]
            places[rank] = order[start:stop]
            filled[rank >> 8] = filled.get(rank >> 8, 0) | _BITS[rank & 255]
            groups |= 1 << (rank >> 8)
        merged, bucket = self.merges.get, places.get
        while groups:
            group = (groups & -groups).bit_length() - 1
            rank = group << 8 | (filled[group] & -filled[group]).bit_length() - 1
            held = places[rank]
            held.sort(reverse=True)
            lower = False
            while held and not lower:
                i = held.pop()
                if pair[i] != rank:
                    continue
                middle, left = end[i], before[i]
                end[i] = stop = end[middle]
                before[stop] = i
                ids[i], ids[middle], pair[middle] = rank, None, None
                pair[i] = after = merged(text[i : end[stop]])
                pair[left] = ahead = merged(text[left:stop])
                if after is not None:
                    if waiting := bucket(after):
                        waiting.append(i)
                    else:
                        places[after] = [i]
                        filled[after >> 8] = filled.get(after >> 8, 0) | _BITS[after & 255]
                        groups |= 1 << (after >> 8)
                        lower = after < rank  # that one goes first, then the rest of this bucket
                if ahead is not None:
                    if waiting := bucket(ahead):
                        waiting.append(left)
                    else:
                        places[ahead] = [left]
                        filled[ahead >> 8] = filled.get(ahead >> 8, 0) | _BITS[ahead & 255]
                        groups |= 1 << (ahead >> 8)
                        lower = lower or ahead < rank
            if not held:
                filled[group] &= ~_BITS[rank & 255]
                if not filled[group]:
                    groups &= ~(1 << group)
        starts = np.flatnonzero(codes == _BORDER[0])
        kept = np.array([x is not None for x in ids])
        cuts = (np.cumsum(kept)[starts] * 4).tolist()  # ends of the borders among the ids' bytes
        found = np.array([x for x in ids if x is not None], np.int32).tobytes()
        return [found[a : b - 4] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, in order; one that is a token as a whole is not split."""
        held: list[bytes] = []
        places: list[int] = []
        size = 0

        def merge() -> None:
            for place, ids in zip(places, self.merge_pieces(held)):
                self.piece_ids[place] = ids
            held.clear(), places.clear()

        for piece in pieces:
            encoded = piece.encode()
            rank = self.ranks.get(encoded)
            self.piece_ids.append(b"" if rank is None else rank.to_bytes(4, sys.byteorder))
            if rank is None:
                held.append(encoded)
                places.append(len(self.piece_ids) - 1)
                size += len(encoded)
                if size >= MERGED_BYTES:
                    merge()
                    size = 0
        if held:
            merge()

    def _ids(self, texts: list[list[int]]) -> Iterator[np.ndarray]:
        """Token ids of texts given as numbers of pieces."""
        new = [*islice(reversed(self.numbers), len(self.numbers) - len(self.piece_ids))]
        if new:
            self._learn(new[::-1])
            self.known_characters += sum(map(len, new))
        for numbers in texts:
            yield np.frombuffer(b"".join(map(self.piece_ids.__getitem__, numbers)), np.int32)
        if self.known_characters > REMEMBERED_CHARACTERS:
            self._forget()

    def _long_text(self, text: str) -> np.ndarray:
        """Token ids of a text whose pieces are not all held at once."""
        pieces = (match[0] for match in self.pieces(text))
        parts = []
        while some := [*map(self.numbers.__getitem__, islice(pieces, PIECES_AT_ONCE))]:
            parts += self._ids([some])
        return np.concatenate(parts)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, as 32-bit integers."""
        ready, characters = [], 0
        for text in texts:
            if len(text) > CHARACTERS_AT_ONCE:
                yield from self._ids(ready)
                ready, characters = [], 0
                yield self._long_text(text)
                continue
            ready.append([*map(self.numbers.__getitem__, self.split(text))])
            characters += len(text)
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._ids(ready)
                ready, characters = [], 0
        yield from self._ids(ready)

    def decode(self, ids: pa.Array) -> bytes:
        """The bytes that the ids stand for; an id outside the vocabulary raises IndexError."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        _, ends, joined = tokens.buffers()  # tokens lie one after the other
        return joined.to_pybytes()[: np.frombuffer(ends, np.int64)[len(ids)]] if len(ids) else b""


def read_rank_file(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> BytePairTokenizer:
    """The tokenizer of a rank file's content; a Python worker builds it once."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return BytePairTokenizer({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_column(text: Column, rank_file: bytes) -> Column:
    """Token ids (array of int) of each text; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(tokenizer(rank_file).encode(t.as_py() or "" for t in texts))
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids) if ids else np.empty(0, np.int32))

    # Spark may otherwise run the encoder once more inside every function applied to its result.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, rank_file: bytes) -> Column:
    """The bytes (binary) that each array of token ids stands for; null for a null array."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        decoder = tokenizer(rank_file)
        return pa.array((None if x.values is None else decoder.decode(x.values) for x in arrays), pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``into``.

    A null or empty text has an empty array. Every row is kept, repeated ones
    too; a column already called ``into`` is replaced.
    """
    return docs.withColumn(into, encode_column(F.col(text), rank_file))


def decode_documents(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes behind its token ids in column ``into``, which it replaces if present."""
    return encoded.withColumn(into, decode_column(F.col(ids), rank_file))
