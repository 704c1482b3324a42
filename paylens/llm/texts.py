"""Shared helpers of the corpus operators: table access and Arrow batch mapping."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, null texts as empty strings.

    Other columns never reach the operator, so their names cannot clash with its own.
    """
    return df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def map_batches(df: DataFrame, run: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType) -> DataFrame:
    """Apply ``run`` to every Arrow batch of ``df``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield run(batch)

    return df.mapInArrow(each, schema)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to hold fewer results in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@contextmanager
def rows_sent_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside send Python workers batches of ``rows`` rows, so that neither side holds many wide rows at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def word_chunks(text: str) -> list[str]:
    """Cut ``text`` before every space that a visible character follows; that space is dropped.

    Byte-level BPE split patterns always start a new piece at such a space, so each chunk
    (with its space put back, except the first) can be encoded alone and its ids be reused.
    """
    if _INNER_SPACE.search(text):
        return _SPACE_BEFORE_WORD.split(text)
    return text.split(" ")


def row_key(id_col: str, text_col: str | Column) -> Column:
    """Key of a row for joining results back: its id and a hash of its text.

    As a struct it also matches rows with a null id, and it tells apart rows that share an id but not a text.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))


def broadcast_if_small(df: DataFrame, n_rows: int, most_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only if its counted rows stay under a bound; else Spark shuffles both sides."""
    return F.broadcast(df) if n_rows <= most_rows else df


class WordHashes(dict):
    """64-bit hashes of words as unsigned integers; at most 400,000 words are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class ChunkIds(dict):
    """Ids of text chunks as little-endian 32-bit integers, each worked out once.

    Split patterns part a letter or digit from the marks after it, so ``word.`` and ``word,`` share the
    ids of ``word``. About ``most`` chunks are remembered.
    """

    MARKS = ".,;:!?*$#%&|<>"

    def __init__(self, encode: Callable[[list[str]], list[bytes]], lead: str = "", most: int = 600_000):
        super().__init__()
        self.encode, self.lead, self.most = encode, lead, most

    def learn(self, chunks: set[str]) -> None:
        """Make the ids of all ``chunks`` known, the new ones encoded together."""
        new = {chunk for chunk in chunks if chunk not in self}
        if len(self) + len(new) > self.most:
            for chunk in list(islice(self, len(self) // 2)):  # the older half
                del self[chunk]
            new = {chunk for chunk in chunks if chunk not in self}
        marked, whole = [], set()
        for chunk in new:
            stem = chunk.rstrip(self.MARKS)
            if stem != chunk and stem and stem[-1].isalnum():
                marked.append((chunk, stem, chunk[len(stem) :]))
                if stem not in self:
                    whole.add(stem)
            else:
                whole.add(chunk)
        words, marks = list(whole), list({mark for *_, mark in marked})
        found = self.encode([self.lead + word for word in words] + marks)
        self.update(zip(words, found))
        mark_ids = dict(zip(marks, found[len(words) :], strict=True))
        self.update((chunk, self[stem] + mark_ids[mark]) for chunk, stem, mark in marked)


class TextEncoder:
    """Ids of whole texts from an ``encode`` function for many short strings at once; known chunks are looked up.

    Texts that hold one of the ``special`` strings are never cut.
    """

    GROUP = 2_000_000  # characters of text cut into chunks at a time

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: Iterable[str] = ()):
        self.encode_strings, self.special = encode, tuple(special)
        self.first, self.later = ChunkIds(encode), ChunkIds(encode, " ")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            if any(mark in text for mark in self.special):
                yield from self._encode_group(group)
                yield from self.encode_strings([text])
                group, size = [], 0
                continue
            group.append(word_chunks(text))
            size += len(text)
            if size >= self.GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        self.first.learn({chunks[0] for chunks in group})
        self.later.learn({chunk for chunks in group for chunk in islice(chunks, 1, None)})
        for first, *later in group:
            yield self.first[first] + b"".join(map(self.later.__getitem__, later))
