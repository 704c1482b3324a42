"""Scoring texts with a bigram model kept in a log-frequency Bloom filter.

Bigram counts are rounded down to powers of two. The filter holds each bigram once for every
power up to its own, so a count is read by asking for one power after another until the filter
says no. Every bigram of the training text is stored, and the filter grows with their number. It
is sent to every task while it is small; beyond that its shards stay where they are, and blocks of
documents send them each word and bigram once, packed, and get the counts back.

Word counts stay exact. Words and bigrams are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from paylens.llm.texts import WordHashes, id_and_text
from paylens.session import materialize

END = b"\n"  # no word holds it
SHARD_BITS = 1 << 20
BITS_PER_ENTRY = 10
PROBES = 5
BIGRAM_WEIGHT = 0.2
ROWS = 2_000  # documents counted at a time
SCORED_ROWS = 250  # documents scored at a time
SENT_WORDS = 8_000_000  # most distinct words whose counts are sent to every task; more are joined by a shuffle
SENT_SHARDS = 1_000  # most filter shards (128 KB each) sent to every task; to more, the bigrams are sent
BLOCK_CHARS = 8_000_000  # text whose words and bigrams are looked up together
PART_SHARDS = 32  # filter shards in which one task looks bigrams up
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_keys(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """Keys of the words of a text and of the end that follows them."""
    words = text.encode().lower().split()
    words.append(END)
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64)


def bigram_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before.view(np.uint64) * _ODD
    mixed ^= mixed >> np.uint64(29)
    return ((mixed + word.view(np.uint64)) * _ODD).view(np.int64)


def _slots(keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """The places of an entry within its shard."""
    for probe in range(PROBES):
        mixed = (keys.view(np.uint64) ^ np.uint64(level * PROBES + probe + 1)) * _ODD
        mixed ^= mixed >> np.uint64(32)
        yield ((mixed * _ODD) >> np.uint64(40)) % np.uint64(SHARD_BITS)


class CountFilter:
    """Bloom filter of bigrams and count levels; level j stands for ``2 ** (j - 1)`` occurrences.

    ``shards`` may be every ``step``-th of ``size`` shards.
    """

    def __init__(self, shards: np.ndarray, levels: int, size: int | None = None, step: int = 1):
        self.shards, self.levels, self.size, self.step = shards, levels, size or len(shards), step

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Stored count of each bigram, 0 where it has none."""
        return np.append(0.0, 2.0 ** np.arange(self.levels))[self.levels_of(keys)]

    def levels_of(self, keys: np.ndarray) -> np.ndarray:
        """Highest stored level of each bigram, 0 where it has none."""
        found = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in range(1, self.levels + 1):
            some = keys[active]
            shard = some % self.size // self.step
            held = np.ones(len(some), bool)
            for slot in _slots(some, level):
                held &= (self.shards[shard, (slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            active = active[held]
            if not len(active):
                break
            found[active] = level
        return found


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(bigram, key, n)``: counts of every word and of every bigram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            texts = [word_keys(text, hashes) for text in batch.column(0).to_pylist()]
            words = np.concatenate(texts)
            end = word_keys("", hashes)
            before = np.concatenate([end, words[:-1]])  # every text follows an end
            for bigram, keys in ((False, words), (True, bigram_keys(before, words))):
                key, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), bigram)), pa.array(key), pa.array(n)], names=["bigram", "key", "n"])

    counted = docs.select(text_col).mapInArrow(run, "bigram boolean, key long, n long")
    return counted.groupBy("bigram", "key").agg(F.sum("n").alias("n"))


class StoredFilter:
    """The filter of all bigrams of ``(key, n)`` as a table ``(shard, bits)``, with as many shards as they need."""

    def __init__(self, bigrams: DataFrame):
        level = F.floor(F.log2("n")).cast("int") + 1
        entries, levels = bigrams.agg(F.coalesce(F.sum(level), F.lit(0)), F.coalesce(F.max(level), F.lit(0))).first()
        self.size, self.levels = max(1, -(-entries * BITS_PER_ENTRY // SHARD_BITS)), levels

        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            bits = np.zeros(SHARD_BITS, bool)
            keys, levels = rows["key"].to_numpy(np.int64), rows["level"].to_numpy()
            for j in range(1, levels.max() + 1):
                for slot in _slots(keys[levels >= j], j):
                    bits[slot.astype(np.int64)] = True
            return pd.DataFrame({"shard": rows["shard"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        placed = bigrams.select("key", level.alias("level"), self.shard_of("key"))
        self.shards = materialize(placed.groupBy("shard").applyInPandas(fill, "shard long, bits binary"), "filter")

    def shard_of(self, key: str) -> Column:
        return F.pmod(F.col(key), F.lit(self.size).cast("long")).alias("shard")

    def gather(self) -> CountFilter:
        """The whole filter in memory."""
        shards = np.zeros((self.size, SHARD_BITS // 8), np.uint8)
        for row in self.shards.toLocalIterator():
            shards[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
        return CountFilter(shards, self.levels)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """``(pair, pairs)``: the stored count of each distinct bigram of ``keys(pair)``, worked out beside its shard."""
        levels = self.levels

        def ask(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
            bits = np.frombuffer(shard["bits"].iloc[0], np.uint8)[None] if len(shard) else np.zeros((1, SHARD_BITS // 8), np.uint8)
            return pd.DataFrame({"pair": asked["pair"], "pairs": CountFilter(bits, levels).counts(asked["pair"].to_numpy(np.int64))})

        asked = keys.distinct().select("pair", self.shard_of("pair"))
        return asked.groupBy("shard").cogroup(self.shards.groupBy("shard")).applyInPandas(ask, "pair long, pairs double")


class Tokens:
    """Words and bigrams of some texts, each different one once, and the sums over every text."""

    def __init__(self, texts: list[str], hashes: dict[bytes, int]):
        keys = [word_keys(text, hashes) for text in texts]
        self.sizes = np.array(list(map(len, keys)))
        tokens = np.concatenate(keys)
        self.words, self.place = np.unique(tokens, return_inverse=True)
        self.pairs = bigram_keys(np.concatenate([tokens[-1:], tokens[:-1]]), tokens)  # the last token is an end

    def sums(self, seen: np.ndarray, pairs: np.ndarray, whole: int) -> list[np.ndarray]:
        """Tokens, known tokens, base score and score of each text, from the counts of ``words`` and ``pairs``."""
        seen = seen.astype(float)[self.place]
        of_before = np.concatenate([seen[-1:], seen[:-1]])
        base = (seen + 1) / whole
        pairs = np.minimum(pairs, seen)
        both = BIGRAM_WEIGHT * pairs / np.maximum(of_before, np.maximum(pairs, 1)) + (1 - BIGRAM_WEIGHT) * base
        first = np.cumsum(self.sizes) - self.sizes
        sums = [np.add.reduceat(x, first) for x in ((seen > 0).astype(np.int64), np.log10(base), np.log10(both))]
        return [self.sizes.astype(np.int64), *sums]


def _count_of(words: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Count of each word by the ascending ``keys`` and their counts ``n``, 0 where it is not among them."""
    if not len(keys):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[at] == words, n[at], 0)


def score_texts(df: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row of ``df``.

    Columns: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and ``score``
    (with bigrams). Null and empty texts are an end alone. Without training rows all tokens are
    unknown. Repeated rows are counted and scored like any other; further columns are ignored.
    """
    learned = id_and_text(df.where(F.coalesce(training, F.lit(False))), id_col, text_col)
    counts = materialize(count_words(learned, text_col), "counts")
    words = counts.where("not bigram").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    stored = StoredFilter(counts.where("bigram").select("key", "n"))
    docs = id_and_text(df, id_col, text_col)
    scored = _score_sent if distinct <= SENT_WORDS and stored.size <= SENT_SHARDS else _score_asked
    return scored(docs, words, stored, total + distinct + 1, _score_schema(docs, id_col)).withColumn("train_tokens", F.lit(total).cast("long"))


def _score_schema(docs: DataFrame, id_col: str) -> StructType:
    fields = [StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())]
    return StructType([docs.schema[id_col], *fields])


def _score_sent(docs: DataFrame, words: DataFrame, stored: StoredFilter, whole: int, schema: StructType) -> DataFrame:
    """Scores with all word counts and the whole filter at hand in every task."""
    model = docs.sparkSession.sparkContext.broadcast(stored.gather())
    known = words.toArrow()
    order = np.argsort(known["key"].to_numpy())
    lexicon = docs.sparkSession.sparkContext.broadcast(tuple(known[name].to_numpy()[order] for name in ("key", "n")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_ROWS):
                rows = batch.slice(start, SCORED_ROWS)
                tokens = Tokens(rows.column(1).to_pylist(), hashes)
                sums = tokens.sums(_count_of(tokens.words, *lexicon.value), model.value.counts(tokens.pairs), whole)
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, sums)], names=schema.names)

    return docs.mapInArrow(run, schema)


def _score_asked(docs: DataFrame, words: DataFrame, stored: StoredFilter, whole: int, schema: StructType) -> DataFrame:
    """The same scores for more words or bigrams than fit into a task.

    Word counts and filter shards are dealt into parts. Every block of documents asks each part for
    its words and bigrams, 8 bytes for each different one, and works out the scores from the answers.
    """
    id_col, text_col = docs.columns
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts, size, levels = -(-stored.size // PART_SHARDS), stored.size, stored.levels
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(chars // BLOCK_CHARS + 1))
    blocks = docs.select(block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartition("block")

    def dealt(keys: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of ``keys`` by part, and where each part starts and the last ends."""
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(parts + 1))

    def read(texts: pa.Table) -> tuple[Tokens, np.ndarray, tuple, tuple]:
        tokens = Tokens(texts["text"].to_pylist(), WordHashes())
        pairs = np.unique(tokens.pairs)
        return tokens, pairs, dealt(tokens.words, tokens.words % parts), dealt(pairs, pairs % size % parts)

    def ask(texts: pa.Table) -> pa.Table:
        tokens, pairs, *both = read(texts)
        sent = []
        for keys, (order, ends) in zip((tokens.words, pairs), both, strict=True):
            keys = keys[order]
            sent.append(pa.array([keys[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()))
        return pa.table([pa.array(np.full(parts, texts["block"][0].as_py())), pa.array(np.arange(parts)), *sent], names=["block", "part", "words", "pairs"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        shards = held.filter(held["bits"].is_valid())
        bits = np.zeros((-(-size // parts), SHARD_BITS // 8), np.uint8)
        for shard, found in zip(shards["shard"].to_pylist(), shards["bits"]):
            bits[shard // parts] = np.frombuffer(found.as_buffer(), np.uint8)
        model = CountFilter(bits, levels, size, parts)
        known = held.filter(held["key"].is_valid()).sort_by("key")
        keys, n = known["key"].to_numpy(), known["n"].to_numpy()
        found = [[], []]
        for row in range(asked.num_rows):
            wanted, pairs = (np.frombuffer(asked[name][row].as_buffer(), np.int64) for name in ("words", "pairs"))
            found[0].append(_count_of(wanted, keys, n).tobytes())
            found[1].append(model.levels_of(pairs).tobytes())
        return pa.table([asked["block"], asked["part"], *(pa.array(x, pa.binary()) for x in found)], names=["block", "part", "words", "pairs"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, (word_order, _), (pair_order, _) = read(texts)
        answers = answers.sort_by("part")
        seen, level = np.empty(len(tokens.words), np.int64), np.empty(len(pairs), np.uint8)
        seen[word_order] = np.frombuffer(b"".join(answers["words"].to_pylist()), np.int64)
        level[pair_order] = np.frombuffer(b"".join(answers["pairs"].to_pylist()), np.uint8)
        counts = np.append(0.0, 2.0 ** np.arange(levels))[level]
        sums = tokens.sums(seen, counts[np.searchsorted(pairs, tokens.pairs)], whole)
        return pa.table([texts["id"], *map(pa.array, sums)], names=schema.names)

    none = lambda kind: F.lit(None).cast(kind)
    held = stored.shards.select((F.col("shard") % parts).alias("part"), "shard", "bits", none("long").alias("key"), none("long").alias("n")).union(
        words.select(F.pmod("key", F.lit(parts)), none("long"), none("binary"), "key", "n"))
    packed = "block long, part long, words binary, pairs binary"
    asked = blocks.groupBy("block").applyInArrow(ask, packed)
    answers = asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(answer, packed)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
