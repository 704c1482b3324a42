"""Alignment of the tokens that two tokenizers cut from the same text.

Both cut the same bytes, so the tokens of a batch are two lists of byte offsets. Lists are flattened, a
running sum of token lengths gives the offset at which every token ends, and a hash join on these offsets
finds the places where tokens of either side end. Between two such places exactly one token of each side
lies: a link. Where both sides end, a group of tokens that cover the same bytes is complete.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from paylens.llm import bpe
from paylens.llm.texts import rows_sent_at_once, small_batches
from paylens.session import materialize

SENT_PAIRS = 2_000_000  # most frequent id pairs that every task is sent, about 35 MB; all others are looked up by a join
FLUSH_PAIRS = 400_000
SENT_ROWS = 1_000  # a row brings some hundred links
PAIR_STEP = 1 << 20  # a pair of ids as one number: first id * PAIR_STEP + second id


def byte_level_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Id of the bytes of every token of a byte-level ``tokenizers`` file, read as JSON; special tokens are left out.

    Such ids are merge ranks as long as merges are listed in the order of the tokens that they make.
    """
    byte_of, special = {letter: byte for byte, letter in bpe.BYTE_LETTERS.items()}, {x["content"] for x in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in tokenizer["model"]["merges"]]
    merged = [vocabulary[left + right] for left, right in merges]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    return {bytes(map(byte_of.__getitem__, entry)): i for entry, i in vocabulary.items() if entry not in special}


def piece_tokens(pieces: list[str]) -> list[bytes]:
    """The bytes that every piece stands for: ``<0xHH>`` is one byte, U+2581 a space."""
    return [
        bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode() for piece in pieces
    ]


class RankEncoder:
    """Ids of texts by merge ranks; special tokens written out in a text are ordinary text."""

    LONG = 500_000  # characters; the fast library fails on much longer runs of white space

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding

        self.fast = Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("i", self.fast(text)).tobytes() if len(text) < self.LONG else bpe.PieceEncoder(self.ranks)([text])[0] for text in texts
        ]


class PieceEncoder:
    """Ids of texts by a sentencepiece model, which puts a space before every text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.tokens = pa.array(piece_tokens(pieces), pa.binary())

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.processor.encode(texts, num_threads=1)]


class Sides(NamedTuple):
    """Both tokenizers of a worker process."""

    first: RankEncoder
    second: PieceEncoder


@lru_cache(maxsize=1)
def _sides(tokenizer_json: str, model: bytes) -> Sides:
    return Sides(RankEncoder(byte_level_ranks(json.loads(tokenizer_json))), PieceEncoder(model))


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _joined(tokens: pa.Array, ids: pa.ListArray) -> Iterator[bytes]:
    """The bytes of each list of ids. Taken tokens lie end to end, so a list runs from the start of its first to the end of its last."""
    _, offsets, data = tokens.take(ids.flatten()).buffers()
    ends = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy()].tolist()
    data = memoryview(data) if data else memoryview(b"")
    return (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))


def encode_both(texts: list[str], sides: Sides) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids of both sides for a space and each text; none where a side does not stand for exactly these bytes, or without text."""
    first, second = sides.first.encode([" " + text for text in texts]), sides.second.encode(texts)
    joined = zip(texts, _joined(sides.first.tokens, _lists(first)), _joined(sides.second.tokens, _lists(second)), strict=True)
    same = [text != "" and a == b == b" " + text.encode() for text, a, b in joined]
    return tuple(_lists([ids if keep else b"" for ids, keep in zip(side, same, strict=True)]) for side in (first, second))


class Aligned(NamedTuple):
    """Tokens and links of a batch; ``*_group`` and ``link_*`` hold positions in the flattened lists."""

    first_group: np.ndarray
    second_group: np.ndarray
    link_first: np.ndarray
    link_second: np.ndarray


def _ends(tokens: pa.Array, ids: pa.ListArray, side: str) -> pa.Table:
    """Offset in the bytes of the batch at which every token ends."""
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(tokens).take(ids.flatten()), pa.int64()))
    return pa.table({"end": ends, side: np.ones(len(ends), bool)})


def align_batch(first: pa.ListArray, second: pa.ListArray, sides: Sides) -> Aligned:
    """Links and groups of all texts at once: both sides of a text cover the same bytes, so texts end at common offsets."""
    ends = _ends(sides.first.tokens, first, "first").join(
        _ends(sides.second.tokens, second, "second"), "end", join_type="full outer", use_threads=False
    )
    order = np.argsort(ends["end"].to_numpy(), kind="stable")
    of_first, of_second = (ends[side].is_valid().to_numpy()[order] for side in ("first", "second"))
    both = of_first & of_second
    before = lambda flags: np.cumsum(flags) - flags  # how many ended earlier
    group = before(both)
    return Aligned(group[of_first], group[of_second], before(of_first), before(of_second))


@lru_cache  # sizes are powers of two, so there are few
def _numerals(size: int) -> pa.Array:
    """Decimal text of every id, followed by each of the marks of ``write_groups``."""
    return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.binary())


def write_groups(first: pa.ListArray, second: pa.ListArray, aligned: Aligned) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    sides = [(first.flatten().to_numpy(), aligned.first_group), (second.flatten().to_numpy(), aligned.second_group)]
    size = 1 + max(int(ids.max(initial=0)) for ids, _ in sides)
    size = 1 << size.bit_length()
    numerals = _numerals(size)
    # a token stands behind all tokens of its own side before it and those of the other side in earlier groups, or up to its own
    (_, group_a), (_, group_b) = sides
    at_a = np.arange(len(group_a)) + np.searchsorted(group_b, group_a, "left")
    at_b = np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")
    codes = np.empty(len(group_a) + len(group_b), np.int64)
    for (ids, group), at, mark in zip(sides, (at_a, at_b), (1, 2), strict=True):
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        codes[at] = ids + size * mark * last
    counts = pc.add(pc.list_value_length(first), pc.list_value_length(second)).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return [text[:-1].decode() for text in _joined(numerals, pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes)))]


def align_texts(
    df: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, groups, links)`` for each row of ``df``.

    The first side encodes a space and the text by a byte-level ``tokenizers`` file, the second the text
    by a sentencepiece model, which puts that space itself. ``groups`` lists the ids that cover the same
    bytes as ``a1,a2|b1;a3|b2,b3``; ``links`` holds one number for each pair of overlapping tokens, see
    ``PAIR_STEP``. Null and empty texts, and texts that one side changes (such as ones with U+2581), have
    no tokens. Repeated rows and null ids are treated like any other, an empty table gives an empty one,
    and further columns of ``df`` are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(tokenizer_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        files = df.sparkSession.sparkContext.broadcast((tokenizer, file.read()))  # vocabulary files, not corpus data
    counted = [StructField(name, LongType()) for name in ("n_a", "n_b", "n_groups")]
    schema = StructType([df.schema[id_col], *counted, StructField("groups", StringType()), StructField("links", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*files.value)
        for batch in small_batches(batches, 200):
            first, second = encode_both(batch.column(1).to_pylist(), sides)
            aligned = align_batch(first, second, sides)
            n_a, n_b = (pc.list_value_length(side).to_numpy().astype(np.int64) for side in (first, second))
            # every group ends with a token of the first side, every link with one of either side
            text_of = pc.list_parent_indices(first).to_numpy()
            ends_group = np.append(np.diff(aligned.first_group) > 0, True)[: len(text_of)]
            n_groups = np.bincount(text_of[ends_group], minlength=len(n_a))
            n_links = np.bincount(text_of[aligned.link_first], minlength=len(n_a))
            pairs = first.flatten().to_numpy()[aligned.link_first].astype(np.int64) * PAIR_STEP
            pairs += second.flatten().to_numpy()[aligned.link_second]
            links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32)), pa.array(pairs))
            groups = pa.array(write_groups(first, second, aligned), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_a, n_b, n_groups)), groups, links], names=schema.names)

    return df.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)`` for each pair of linked ids: its links in the corpus, and whether no pair of its second id has more."""
    schema = StructType([StructField("pair", LongType()), StructField("n", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of one task, merged as batches arrive and sent on before they grow large."""
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

        for batch in small_batches(batches):
            pairs = batch.column(0).flatten()
            counts = pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            held.append(counts.rename_columns(["pair", "n"]))
            if sum(map(len, held)) > 2 * FLUSH_PAIRS:
                held = [merged()]
                if len(held[0]) > FLUSH_PAIRS:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    pairs = aligned.select("links").mapInArrow(run, schema).groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs, "pair-counts")
    second = F.col("pair") % PAIR_STEP
    most = pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # one row for each id of the vocabulary
    return pairs.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, most: int) -> int:
    """The least count for which no more than ``most`` pairs are as frequent, read from a histogram of a few hundred steps."""
    step = F.floor(8 * F.log2("n"))
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("pairs"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    total, least = 0, 1 << 62
    for row in steps:
        total += row.pairs
        if total > most:
            break
        least = row.least
    return least


def rate_links(aligned: DataFrame, most_sent: int = SENT_PAIRS) -> DataFrame:
    """The columns of ``aligned`` without ``links``, with ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often the ids of each link are linked in the whole corpus; ``n_best`` counts
    the links whose second id is linked with no other id more often. Documents without links have zeros.
    """
    spark = aligned.sparkSession
    with rows_sent_at_once(spark, SENT_ROWS):
        rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "links")  # a stored number stays the same
        counts = materialize(count_pairs(rows), "pair-ranks")
    known = counts.where(F.col("n") >= _frequent(counts, most_sent)).toArrow().sort_by("pair")  # at most ``most_sent`` rows
    sent = spark.sparkContext.broadcast([known[name].to_numpy() for name in ("pair", "n", "best")])
    kept = [field for field in rows.schema.fields if field.name != "links"]
    added = [StructField(name, LongType()) for name in ("n_links", "n_best", "count_sum")]
    schema = StructType([*kept, *added, StructField("rest", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        for batch in small_batches(batches, 200):
            links = batch.column("links")
            flat, text_of = links.flatten().to_numpy(), pc.list_parent_indices(links).to_numpy()
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            found = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            at, text = at[found], text_of[found]
            sums = np.zeros((2, len(links) + 1), np.int64)
            for total, values in zip(sums, (best[at].astype(np.int64), n[at]), strict=True):
                total[1:] = np.concatenate([[0], np.cumsum(values)])[np.searchsorted(text, np.arange(len(links)), "right")]
            left = np.concatenate([[0], np.cumsum(np.bincount(text_of[~found], minlength=len(links)))]).astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(left), pa.array(flat[~found]))
            n_links = pc.cast(pc.list_value_length(links), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), n_links, *map(pa.array, np.diff(sums)), rest], names=schema.names
            )

    with rows_sent_at_once(spark, SENT_ROWS):
        rated = materialize(rows.mapInArrow(run, schema), "rated-links")
    rare = rated.select("row", F.explode("rest").alias("pair")).join(counts, "pair").groupBy("row")
    rare = rare.agg(F.sum(F.col("best").cast("long")).alias("rare_best"), F.sum("n").alias("rare_sum"))
    add = lambda name, other: (F.col(name) + F.coalesce(F.col(other), F.lit(0))).alias(name)
    names = [field.name for field in kept if field.name != "row"]
    return rated.join(rare, "row", "left").select(*names, "n_links", add("n_best", "rare_best"), add("count_sum", "rare_sum"))
