"""Removal of long byte strings that occur earlier in the corpus, by sorted suffixes.

Suffixes are sorted by their first ``LENGTH`` bytes and, where these are equal, by their place in the corpus.
A suffix that follows an equal one repeats it, so the bytes of its prefix are removed; the first copy stays.
How much further a match reaches makes no difference and is not worked out.

Sorting every suffix of a corpus in one place is out of the question, so suffixes are brought
together by content first. The least hash of the ``KEY``-byte strings inside a window of
``LENGTH`` bytes depends on the window alone, so equal windows always carry the same key.
Consecutive windows with the same string as their key form a run:

1. Keys that occur once in the corpus cannot repeat anything and are dropped.
2. Runs that equal an earlier run are removed whole. This settles the inside of long copies.
3. The first runs of each kind that share a key, such as the ends of a copied passage, go to
   the suffix sort. Keys with more than ``CROWD`` different runs compare window hashes
   instead, which Spark can reduce to a minimum before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from paylens.llm.texts import id_and_text, row_key
from paylens.session import materialize

LENGTH = 100
KEY = 32
CROWD = 2_000
PIECE = 1 << 17  # bytes hashed at a time; small enough for processor caches
SENT_KEYS = 20_000_000  # most repeated keys sent to every task (8 bytes each); more are joined by a shuffle
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**31 - 1)
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from their hashes."""
    mixed = left * _ODD
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    return mixed


def _runs(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in texts laid end to end: text number, first window, number of windows, key and hash."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashes, size = _BYTES[data], 1
    while size < KEY:
        hashes, size = _pair(hashes[:-size], hashes[size:]), 2 * size
    double = _pair(hashes[:-KEY], hashes[KEY:])
    rest = LENGTH - 2 * KEY
    windows = _pair(double[: len(data) - LENGTH + 1], double[rest:])
    # the upper bits of the hash, then the place: of equal strings in a window the first one counts
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size, wide = 1, LENGTH - KEY + 1
    while 2 * size <= wide:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(windows)], least[wide - size :][: len(windows)])

    ends = np.cumsum(lengths)
    starts = ends - lengths
    long = lengths >= LENGTH
    first, last = starts[long], ends[long] - LENGTH  # first and last window of each text that has one
    edge = np.zeros(len(windows) + 1, bool)
    edge[1:-1] = least[1:] != least[:-1]
    edge[first] = edge[last + 1] = True
    begin = np.flatnonzero(edge[:-1])
    stop = np.append(begin[1:], len(windows))
    text = np.searchsorted(ends, begin, side="right")
    inside = begin <= ends[text] - LENGTH
    begin, stop, text = begin[inside], stop[inside], text[inside]
    total = np.concatenate([[np.uint64(0)], np.cumsum(windows * (windows | np.uint64(1)))])
    whole = _pair(_pair(total[stop] - total[begin], windows[begin]), windows[stop - 1] + (stop - begin).astype(np.uint64))
    return text, begin - starts[text], stop - begin, hashes[least[begin] & _PLACE].view(np.int64), whole.view(np.int64)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bytes and lengths of consecutive texts, about ``PIECE`` bytes at a time, with the number of the first text."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(binary):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], np.diff(offsets[at : to + 1])
        at = to


def _keys(docs: DataFrame) -> DataFrame:
    """The key of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, lengths in _pieces(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_runs(data, lengths)[3])], names=["key"])

    return docs.select("text").mapInArrow(run, "key long")


def _runs_like(docs: DataFrame, wanted: DataFrame, by: str) -> DataFrame:
    """Runs whose key or hash (``by``) is in ``wanted``: ``(doc, key, run, start, n)``, and ``bytes`` if found by hash."""
    known = None
    if wanted.count() <= SENT_KEYS:
        known = docs.sparkSession.sparkContext.broadcast(np.sort(wanted.select(by).toArrow()[by].to_numpy()))
    longs = [StructField(name, LongType()) for name in ("key", "run", "start", "n")]
    schema = StructType([docs.schema["doc"], *longs, *([StructField("bytes", BinaryType())] if by == "run" else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, lengths in _pieces(batch.column(1)):
                text, start, n, key, whole = _runs(data, lengths)
                if known is not None and len(key):
                    each = key if by == "key" else whole
                    near = np.minimum(np.searchsorted(known.value, each), max(0, len(known.value) - 1))
                    keep = known.value[near] == each if len(known.value) else np.zeros(len(key), bool)
                    text, start, n, key, whole = (x[keep] for x in (text, start, n, key, whole))
                columns = [batch.column(0).take(pa.array(text + first)), *map(pa.array, (key, whole, start, n))]
                if by == "run":
                    raw, at = data.tobytes(), (np.cumsum(lengths) - lengths)[text] + start
                    columns.append(pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + n + LENGTH - 1).tolist(), strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = docs.select("doc", "text").mapInArrow(run, schema)
    return found if known is not None else found.join(wanted, by, "left_semi")


def repeated_starts(data: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the suffix at each of ``starts`` has an earlier match of ``length`` bytes; ``order`` ranks them in the corpus.

    Suffixes are sorted by their first ``length`` bytes, which doubling ranks as single numbers.
    """
    rank, size = data.astype(np.int64), 1
    while 2 * size <= length:
        rank, size = np.unique(rank[:-size] * (rank.max() + 1) + rank[size:], return_inverse=True)[1], 2 * size
    prefix = rank[starts] * (rank.max() + 1) + rank[starts + length - size]
    suffixes = np.lexsort((order, prefix))
    same = prefix[suffixes[1:]] == prefix[suffixes[:-1]]
    found = np.zeros(len(starts), bool)
    # equal prefixes stand together in corpus order, so an earlier match is the one just before
    found[suffixes[1:]] = same & (order[suffixes[1:]] > order[suffixes[:-1]])
    return found


def _factor_spans(edges: DataFrame) -> DataFrame:
    """Removed spans of the runs in ``edges``, compared with all runs of the same key."""
    schema = StructType([edges.schema["doc"], StructField("start", LongType()), StructField("end", LongType())])

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        parts = rows["bytes"].to_pylist()
        sizes = np.array(list(map(len, parts)))
        n = sizes - LENGTH + 1
        text = np.repeat(np.arange(len(n)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        starts = np.repeat(np.cumsum(sizes) - sizes, n) + inner
        place = rows["start"].to_numpy()[text] + inner
        places = [place, rows["hash"].to_numpy()[text], rows["id"].to_numpy()[text]]
        order = np.lexsort(places)
        next_place = np.any([x[order][1:] != x[order][:-1] for x in places], axis=0)
        position = np.empty(len(order), np.int64)
        position[order] = np.concatenate([[0], np.cumsum(next_place)])  # repeated rows stand at the same place
        hit = repeated_starts(np.frombuffer(b"".join(parts), np.uint8), starts, position)
        chosen, at = text[hit], place[hit]
        new = np.ones(len(at), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
        last = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else np.empty(0, np.int64)
        docs = rows["doc"].take(pa.array(chosen[new]))
        docs = docs.combine_chunks() if isinstance(docs, pa.ChunkedArray) else docs
        return pa.RecordBatch.from_arrays([docs, pa.array(at[new]), pa.array(at[last] + LENGTH)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # runs of the last key so far; at most CROWD of them
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            keys = rows["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield solve(rows.slice(0, cut))
            waiting = rows.slice(cut)
        if waiting is not None and waiting.num_rows:
            yield solve(waiting)

    return edges.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``(doc, start, end)`` of ``docs(doc, text)`` covered by strings of ``LENGTH`` bytes that also start earlier."""
    keys = _keys(docs).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    runs = materialize(_runs_like(docs, materialize(keys, "keys"), "key"), "runs")

    place = F.struct("doc", "start")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.min("key").alias("key"), F.count("*").alias("copies"))
    firsts = materialize(firsts, "first-runs")
    later = runs.select("run", "doc", "start", "n").join(firsts.where("copies > 1").select("run", "first"), "run").where(place != F.col("first"))
    whole = later.select("doc", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))

    shared = firsts.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = materialize(firsts.join(shared, "key").select("run", "first", "kinds"), "edge-runs")
    edges = _runs_like(docs, edges.select("run"), "run").join(edges, "run").where(place == F.col("first"))
    edges = materialize(edges.select("doc", "key", "start", "n", "bytes", "kinds"), "edges")
    ordered = edges.withColumns({"id": F.coalesce(F.col("doc.id").cast("long"), F.lit(-(2**63))), "hash": F.col("doc.hash")})
    factors = _factor_spans(ordered.where(F.col("kinds") <= CROWD))

    crowd = edges.where(F.col("kinds") > CROWD).select("doc", "start", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"))
    crowd = crowd.select("doc", (F.col("start") + F.col("i")).alias("start"), F.xxhash64(F.substring("bytes", F.col("i").cast("int") + 1, F.lit(LENGTH))).alias("window"))
    least = crowd.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = crowd.join(least, "window").where(place != F.col("first")).select("doc", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(factors).union(crowded)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, n_bytes, n_removed, n_spans, kept)`` for each row of ``df``.

    ``kept`` holds the bytes that remain, ``n_spans`` counts the maximal removed runs. Documents
    are in order of their ids, which must be integers; a null id comes first, and rows that share an id are in the
    order of a hash of their text. Rows that repeat both id and text count as one document. Null
    and empty texts have nothing to remove; further columns are ignored.
    """
    docs = id_and_text(df, id_col, text_col).select(row_key(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(docs.select("doc", "text"))
    spans = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    longs = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([df.schema[id_col], *longs, StructField("kept", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data, kept, at, n_spans = text.encode(), [], 0, 0
                for span in found.as_py() or ():
                    if span["start"] > at or not n_spans:
                        kept.append(data[at : span["start"]])
                        n_spans += 1
                    at = max(at, span["end"])
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(rest), n_spans, rest))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)] if rows else None
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(run, schema)
