"""Token ids on disk as wavelet matrices: one file of bit planes per shard of documents.

A wavelet matrix keeps a sequence of ids as one bit plane for each bit of an id. With counts
of ones at regular steps (``RANK_STEP``) it answers, from the same compressed file, which id
stands at a position, how often an id occurs and where, without decoding the other ids.
Shards are Parquet rows, so any file system that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from paylens.llm.bpe import BYTE_LETTERS
from paylens.llm.texts import id_and_text, word_chunks

SHARD_TOKENS = 2_000_000
RANK_STEP = 512
_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
INNER_SPACE = rf"{_SPACE} (?:{_SPACE}|\z)"  # where a text cannot simply be cut at its spaces


class WaveletMatrix:
    """Bit planes of a sequence of ids, from the highest bit to the lowest."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros = length, list(zeros)
        self.planes = [np.frombuffer(plane, np.uint8) for plane in planes]
        self.ranks = [np.frombuffer(rank, "<u4") for rank in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        highest = int(ids.max(initial=0))
        ids = ids.astype(np.min_scalar_type(highest))
        for bit in reversed(range(highest.bit_length())):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            steps = np.add.reduceat(ones, np.arange(0, len(ids), RANK_STEP), dtype=np.uint32)
            ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes())
            low = ids.compress(~ones)
            zeros.append(len(low))
            ids = np.concatenate([low, ids.compress(ones)])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, position: int) -> int:
        """Ones of a plane before ``position``."""
        step = position // RANK_STEP
        part = self.planes[level][step * RANK_STEP // 8 : -(-position // 8)]
        return int(self.ranks[level][step]) + int(np.unpackbits(part, bitorder="little")[: position - step * RANK_STEP].sum())

    def access(self, position: int) -> int:
        found = 0
        for level, zeros in enumerate(self.zeros):
            one = self.planes[level][position >> 3] >> (position & 7) & 1
            before = self._ones(level, position)
            position = zeros + before if one else position - before
            found = found << 1 | int(one)
        return found

    def _range(self, token: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` stand after the last plane."""
        if token < 0 or token >> len(self.zeros):
            return 0, 0
        start, end = 0, self.length
        for level, zeros in enumerate(self.zeros):
            first, last = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + first, zeros + last
            else:
                start, end = start - first, end - last
        return start, end

    def count(self, token: int) -> int:
        start, end = self._range(token)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """Every position of ``token``, ascending: its places after the last plane, followed back up."""
        places = np.arange(*self._range(token))
        for level in reversed(range(len(self.zeros))):
            if not len(places):
                break
            ones = self._bits(level)
            one = token >> (len(self.zeros) - 1 - level) & 1
            places = np.flatnonzero(ones == one)[places - (self.zeros[level] if one else 0)]
        return places

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)

    def decode(self) -> np.ndarray:
        """The whole sequence as 32-bit ids."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.zeros)) - 1))
        for bit, level in enumerate(reversed(range(len(self.zeros)))):
            ones, above = self._bits(level), np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[: self.zeros[level]]
            above[np.flatnonzero(ones)] = ids[self.zeros[level] :] | ids.dtype.type(1 << bit)
            ids = above
        return ids.astype(np.uint32)


class WordEncoder:
    """Whole texts to ids by a byte-level ``tokenizers`` file.

    A text is cut into words, which never share a token, and the library encodes each different word once,
    many in one string: only the first token of a word after a space holds that space, which tells the words
    apart again. About ``most`` words stay known. Texts with a special token written out are never cut, so
    it becomes its own id, as the library does by default.
    """

    GROUP = 16_000_000  # bytes of text cut into words at a time
    JOINED = 200

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncommon = "|".join([INNER_SPACE, *map(re.escape, self.special)])
        vocabulary = self.tokenizer.get_vocab()
        self.with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.with_space[[i for token, i in vocabulary.items() if BYTE_LETTERS[ord(" ")] in token]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // self.GROUP
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_group(texts[start:end])

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        if pc.any(pc.match_substring_regex(texts, self.uncommon)).as_py():
            cut = pa.array([[x] if any(mark in x for mark in self.special) else word_chunks(x) for x in texts.to_pylist()], pa.list_(pa.string()))
        else:
            cut = pc.split_pattern(texts, " ")
        words, n_words = cut.flatten(), pc.list_value_length(cut).to_numpy()
        later = np.ones(len(words), bool)
        later[np.cumsum(n_words) - n_words] = False  # no space before the first word of a text
        first, rest = words.filter(pa.array(~later)), words.filter(pa.array(later)).dictionary_encode()
        place = np.empty(len(words), np.int64)
        place[later] = self._learn(rest.dictionary)[rest.indices.to_numpy()]
        place[~later] = len(self.ids) + np.arange(len(first))
        found = pa.concat_arrays([self.ids, self._lists(*self._alone(first.to_pylist()))]).take(pa.array(place))
        ids = found.flatten().to_numpy().astype("<u4", copy=False).tobytes()
        ends = (4 * found.offsets.to_numpy()[np.cumsum(n_words)].astype(np.int64)).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Make the ids of all ``words`` known, each with a space before it, and return their places."""
        new = words.filter(pc.invert(pc.is_in(words, value_set=self.words)))
        if len(self.words) + len(new) > self.most:
            self._forget()
            new = words
        plain, other = [], []
        for word in new.to_pylist():
            (other if not word or word[0].isspace() or " " in word else plain).append(word)
        joined, _ = self._alone(["".join([" " + word for word in plain[i : i + self.JOINED]]) for i in range(0, len(plain), self.JOINED)])
        sizes = np.diff(np.flatnonzero(self.with_space[joined]), append=len(joined))
        found = [self._lists(joined, sizes), self._lists(*self._alone([" " + word for word in other]))]
        self.words = pa.concat_arrays([self.words, pa.array([*plain, *other], pa.string())])
        self.ids = pa.concat_arrays([self.ids, *found])
        return pc.index_in(words, value_set=self.words).to_numpy()

    def _alone(self, strings: list[str]) -> tuple[np.ndarray, list[int]]:
        """Ids of all strings end to end, and how many each has."""
        ids, sizes = array("I"), []
        for start in range(0, len(strings), 100):  # the library's results are far larger than the ids
            for found in self.tokenizer.encode_batch_fast(strings[start : start + 100], add_special_tokens=False):
                ids.extend(found.ids)
                sizes.append(len(found))
        return np.array(ids, np.uint32), sizes

    @staticmethod
    def _lists(ids: np.ndarray, sizes: Iterable[int]) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that its words stay known."""
    return WordEncoder(tokenizer_json)


SHARD_SCHEMA = [
    StructField("part", LongType()),
    StructField("shard", LongType()),
    StructField("lengths", ArrayType(LongType())),
    StructField("zeros", ArrayType(LongType())),
    StructField("planes", ArrayType(BinaryType())),
    StructField("ranks", ArrayType(BinaryType())),
]


def write_tokens(
    df: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``df``, end each with ``end_id`` and write the ids in ascending order of ``id_col``.

    ``path`` must not exist. Null and empty texts hold only the end id; null ids come first;
    rows with the same id follow one another in the order of their texts; an empty table gives
    a store without shards. Further columns of ``df`` are ignored.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, not corpus data
    ids_type = StructField("doc_ids", ArrayType(df.schema[id_col].dataType))
    schema = StructType([*SHARD_SCHEMA, ids_type])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        found: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(found), "<u4"))
            row = [part, shard, [len(x) // 4 for x in found], matrix.zeros, [x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.ranks], doc_ids]
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names=schema.names)

        for batch in batches:
            kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.binary())] * 2, pa.list_(batch.column(0).type)]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                found.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SHARD_TOKENS:
                    yield flush()
                    doc_ids, found, size, shard = [], [], 0, shard + 1
        if found:
            yield flush()

    ordered = id_and_text(df, id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(run, schema).write.mode("errorifexists").parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _starts(shards: DataFrame) -> DataFrame:
    """Ids before each shard: running sums within a part, and over the parts, of which there are as many as tasks wrote.

    One short row for about ``SHARD_TOKENS`` ids, so it can be sent to the ids instead of shuffling them.
    """
    sizes = shards.select("part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(up_to), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return sizes.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("before")).alias("shard_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``(doc_id, start, n_tokens, ids)``, ids as little-endian 32-bit integers."""
    shards = _shards(spark, path)
    id_type = shards.schema["doc_ids"].dataType.elementType
    schema = StructType(
        [StructField("part", LongType()), StructField("shard", LongType()), StructField("doc_id", id_type), StructField("offset", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, shard, lengths, zeros, planes, ranks, doc_ids = (column[i] for column in batch.columns)
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                data = WaveletMatrix(int(ends[-1]), zeros.as_py(), planes.as_py(), ranks.as_py()).decode().astype("<u4").tobytes()
                texts = [data[4 * (end - length) : 4 * end] for end, length in zip(ends.tolist(), n.tolist(), strict=True)]
                same = [pa.array(np.full(len(n), x.as_py())) for x in (part, shard)]
                yield pa.RecordBatch.from_arrays([*same, doc_ids.values, pa.array(ends - n), pa.array(n), pa.array(texts, pa.binary())], names=schema.names)

    documents = shards.select("part", "shard", "lengths", "zeros", "planes", "ranks", "doc_ids").mapInArrow(run, schema)
    return documents.join(F.broadcast(_starts(shards)), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of one id in the store, as ``position`` among all ids, looked up in the planes."""
    schema = StructType([StructField("part", LongType()), StructField("shard", LongType()), StructField("offset", LongType())])
    shards = _shards(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = WaveletMatrix(sum(row["lengths"]), row["zeros"], row["planes"], row["ranks"]).positions(token)
                same = [pa.array(np.full(len(found), row[x])) for x in ("part", "shard")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found.astype(np.int64))], names=schema.names)

    places = shards.select("part", "shard", "lengths", "zeros", "planes", "ranks").mapInArrow(run, schema)
    return places.join(F.broadcast(_starts(shards)), ["part", "shard"]).select((F.col("shard_start") + F.col("offset")).alias("position"))
