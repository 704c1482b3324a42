"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A piece of text starts as single bytes. The leaves of a segment tree hold the merge rank of
every live byte range with its right neighbour; the root leads to the leftmost pair of least
rank. A merge changes three leaves, so a piece of n bytes takes O(n log n) steps however
long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from paylens.llm.texts import TextEncoder, id_and_text, small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = 1 << 60
#: How byte-level vocabularies write each byte: printable Latin-1 characters as themselves, the others as the characters from 256 on.
_PLAIN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: chr(byte) for byte in _PLAIN} | {byte: chr(256 + i) for i, byte in enumerate(sorted({*range(256)} - _PLAIN))}


def read_vocabulary(path: str | None = None) -> bytes:
    """Contents of a ``.tiktoken`` file; by default that of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Merge rank of every token."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the leftmost pair of least rank until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    rank_of = ranks.get
    size = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * size)
    for i in range(n - 1):
        tree[size + i] = rank_of(piece[i : i + 2], _NO_PAIR)
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left <= right else right
    end = list(range(1, n + 1))  # of the live range that starts at each position
    before = list(range(-1, n - 1))

    def put(position: int, rank: int) -> None:
        node = size + position
        tree[node] = rank
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            least = left if left <= right else right
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] != _NO_PAIR:
        node = 1
        while node < size:
            node *= 2
            if tree[node] > tree[node + 1]:
                node += 1
        start = node - size
        gone = end[start]
        end[start] = stop = end[gone]
        put(gone, _NO_PAIR)
        if stop < n:
            before[stop] = start
            put(start, rank_of(piece[start : end[stop]], _NO_PAIR))
        else:
            put(start, _NO_PAIR)
        if before[start] >= 0:
            put(before[start], rank_of(piece[before[start] : stop], _NO_PAIR))
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class PairRanks:
    """Merge ranks of neighbouring tokens, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs = np.array([*found, (1 << 62, _NO_PAIR)], np.int64)
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0])].T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``_NO_PAIR`` if it has none or a side is missing (-1)."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.ranks[at], _NO_PAIR)


def merge_pieces(pieces: list[bytes], size: int, byte_ids: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """``merge_piece`` for many pieces of fewer than ``size`` bytes, a power of two: row i holds the segment tree of piece i."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    live = np.arange(size) < lengths[:, None]
    tokens = np.full(live.shape, -1, np.int64)  # by the start of their range; the last column stays empty
    tokens[live] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    end = np.tile(np.arange(1, size + 1), (len(pieces), 1))
    before = np.tile(np.arange(-1, size - 1) % size, (len(pieces), 1))
    tree = np.full((len(pieces), 2 * size), _NO_PAIR, np.int64)
    tree[:, size:-1] = pair_ranks(tokens[:, :-1], tokens[:, 1:])
    level = size
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
    while len(rows):
        node = np.ones(len(rows), np.int64)
        while node[0] < size:
            node *= 2
            node += tree[rows, node] > tree[rows, node + 1]
        start = node - size
        gone, previous = end[rows, start], before[rows, start]
        stop = end[rows, gone]
        tokens[rows, start], tokens[rows, gone] = tree[rows, 1], -1
        end[rows, start] = stop
        before[rows, stop] = start
        merged, three = tokens[rows, start], np.tile(rows, 3)
        node = np.concatenate([gone, start, previous]) + size
        tree[three, node] = np.concatenate(
            [np.full(len(rows), _NO_PAIR), pair_ranks(merged, tokens[rows, stop]), pair_ranks(tokens[rows, previous], merged)]
        )
        while node[0] > 1:
            node >>= 1
            tree[three, node] = np.minimum(tree[three, 2 * node], tree[three, 2 * node + 1])
        rows = rows[tree[rows, 1] != _NO_PAIR]
    ids = tokens[tokens >= 0].astype("<i4").tobytes()
    ends = (4 * np.cumsum((tokens >= 0).sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class PieceEncoder:
    """Encodes many short strings at once: split into pieces, short pieces merged side by side, long ones alone."""

    SIZES = (8, 16, 32, 64)

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.pair_ranks = PairRanks(ranks)

    def __call__(self, strings: list[str]) -> list[bytes]:
        cut = [[piece.encode() for piece in self.split(string)] for string in strings]
        known: dict[bytes, bytes] = {}
        short: dict[int, list[bytes]] = {size: [] for size in self.SIZES}
        for piece in {piece for pieces in cut for piece in pieces}:
            size = max(self.SIZES[0], 1 << len(piece).bit_length())
            if piece in self.ranks or size not in short:
                known[piece] = array("i", merge_piece(piece, self.ranks)).tobytes()
            else:
                short[size].append(piece)
        for size, pieces in short.items():
            known.update(zip(pieces, merge_pieces(pieces, size, self.byte_ids, self.pair_ranks), strict=True))
        return [b"".join([known[piece] for piece in pieces]) for pieces in cut]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that its chunks stay known."""
    return TextEncoder(PieceEncoder(parse_ranks(vocabulary)))


def encode_texts(df: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, ids array<int>)`` for each row of ``df``.

    Null and empty texts give no ids. Repeated rows and null ids are encoded like any other,
    an empty table gives an empty one, and further columns of ``df`` are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file, not corpus data
    schema = StructType([df.schema[id_col], StructField("ids", ArrayType(IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in small_batches(batches):
            found = list(encoder.encode(batch.column(1).to_pylist()))
            offsets = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=schema.names)

    return id_and_text(df, id_col, text_col).mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocabulary: bytes, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids_col`` stands for; a null list gives no bytes.

    An existing column named ``out_col`` is replaced.
    """
    ranks = parse_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = df.sparkSession.sparkContext.broadcast(tokens)
    df = df.drop(out_col)
    schema = StructType([*df.schema.fields, StructField(out_col, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.binary())
        for batch in small_batches(batches):
            column = batch.column(batch.schema.names.index(ids_col))
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            found = vocabulary.take(column.flatten())
            # the tokens lie end to end, so a text runs from the start of its first token to the end of its last
            _, offsets, data = found.buffers()
            ends = np.frombuffer(offsets, np.int32)[np.concatenate([[0], np.cumsum(lengths)])]
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends), data])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return df.mapInArrow(run, schema)
