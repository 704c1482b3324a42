"""Near duplicates: an exact Jaccard join of word shingles with a prefix tree.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at
least ``SIMILARITY``. The steps, none of which loses a link:

1. Texts with the same set form a class; from here on only classes are compared.
2. A linked class shares many of the first shingles (in hash order) with other classes, and at
   least three quarters of all its shingles. Classes that do not are set aside.
3. The others order their shingles from rare to frequent. Linked classes share one of the
   first quarter. All classes that share such a shingle belong to the bucket of the least of them.
4. Each class first goes to the bucket that it shares most with. There most copies of a text find
   one another, so few buckets are left whose classes are not all connected yet. Only those are
   filled with all their classes.
5. Each bucket stores its sets in a prefix tree. A set walks down the tree, so that overlaps
   with common beginnings are counted once, and leaves a branch as soon as the shingles that
   remain cannot reach the similarity, or when the branch holds only sets it is connected with.

Shingles and classes are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paylens.llm.components import connected_components
from paylens.llm.texts import WordHashes, broadcast_if_small, id_and_text, row_key
from paylens.session import materialize

WORDS = 5
SIMILARITY = 75  # per cent
SPARE = 10  # per cent of a set by which the first comparison looks further than it must
FREQUENT = 200_000  # most shingles whose frequency is sent to the tasks; the order of the others is free
BUCKET = 4_000  # classes compared in one task; larger buckets are split into pairs of parts
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than ``WORDS`` words is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = (found ^ (found >> np.uint64(29))) * _MIX + each[i : i + n]
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return np.unique((found ^ (found >> np.uint64(29))).view(np.int64))


def _spare(n: int) -> int:
    return n - -(-SIMILARITY * n // 100) + -(-SPARE * n // 100)


def _signatures(docs: DataFrame, id_col: str) -> DataFrame:
    """``(row, id, n, class, first)``: set size, hash of the set and its first shingles in hash order."""
    key = docs.schema["row"]
    schema = StructType([key, docs.schema[id_col], StructField("n", LongType()), StructField("class", LongType()), StructField("first", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(text, hashes) for text in batch.column(2).to_pylist()]
            classes = [xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63 for x in sets]
            first = [x[: _spare(len(x))] for x in sets]
            offsets = np.cumsum([0, *map(len, first)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*first, np.empty(0, np.int64)])))
            columns = [batch.column(0), batch.column(1), pa.array([len(x) for x in sets], pa.int64()), pa.array(classes, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _sets(docs: DataFrame) -> DataFrame:
    """``(class, shingles)`` of rows ``(class, text)``."""
    schema = StructType([StructField("class", LongType()), StructField("shingles", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = pa.array([shingles(text, hashes) for text in batch.column(1).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=schema.names)

    return docs.mapInArrow(run, schema)


def _alone(entries: DataFrame) -> DataFrame:
    """``(class, n_alone)``: how many of the shingles in ``entries`` (class, shingle) no other class has."""
    owners = entries.groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("other")).where("class = other")
    return owners.groupBy("class").agg(F.count("*").alias("n_alone"))


def _ranked(sets: DataFrame) -> DataFrame:
    """Order each set from rare to frequent; ``prefix`` is the part that linked sets must share a shingle of."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    frequent = counts.where("n > 1").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow().sort_by("shingle")
    known = sets.sparkSession.sparkContext.broadcast((frequent["shingle"].to_numpy(), frequent["n"].to_numpy()))
    schema = StructType([*sets.schema.fields, StructField("prefix", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = known.value
        for batch in batches:
            ordered, prefixes = [], []
            for one in batch.column(1):
                one = one.values.to_numpy(zero_copy_only=False)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, one), len(keys) - 1)
                    one = one[np.lexsort((one, np.where(keys[at] == one, n[at], 0)))]
                ordered.append(one)
                prefixes.append(one[: len(one) - -(-SIMILARITY * len(one) // 100) + 1])
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (ordered, prefixes))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=schema.names)

    return sets.mapInArrow(run, schema)


class _Node:
    """A branch of the prefix tree: the shingles it adds, the branches below and the range of set sizes in it."""

    __slots__ = ("below", "ends", "least", "most", "one", "part")

    def __init__(self, part: tuple[int, ...], size: int, one: int | None):
        self.part, self.below, self.ends, self.least, self.most, self.one = part, {}, [], size, size, one


class PrefixTree:
    """Sets in a common order, joined with each new one as it comes; keeps who is connected with whom."""

    def __init__(self):
        self.root, self.parent = _Node((), 0, None), []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, ordered: tuple[int, ...], known: int | None = None) -> int:
        """Connect the set with ``known``, if given, and with every set it is similar to, then store it."""
        me, size, own = len(self.parent), len(ordered), set(ordered)
        self.parent.append(me if known is None else self.find(known))
        waiting = [(node, 0, 0) for node in self.root.below.values()]
        while waiting:
            node, overlap, depth = waiting.pop()
            if node.one is not None and self.find(node.one) == self.find(me):
                continue
            overlap += len(own.intersection(node.part))
            depth += len(node.part)
            least = max(node.least, depth)
            best = overlap + min(size - overlap, node.most - depth)  # if all that remains were shared
            if 100 * best < SIMILARITY * (size + max(least, best) - best):
                continue
            for other in node.ends:
                if 100 * overlap >= SIMILARITY * (size + depth - overlap):
                    self.parent[self.find(other)] = self.find(me)
            waiting += [(child, overlap, depth) for child in node.below.values()]
        self._store(ordered, me)
        return me

    def _store(self, ordered: tuple[int, ...], me: int) -> None:
        node, at, size = self.root, 0, len(ordered)
        while at < size:
            child = node.below.get(ordered[at])
            if child is None:
                node.below[ordered[at]] = child = _Node(ordered[at:], size, me)
                child.ends.append(me)
                return
            part, same = child.part, 0
            while same < len(part) and at + same < size and part[same] == ordered[at + same]:
                same += 1
            if same < len(part):  # split the branch where the two part ways
                upper = _Node(part[:same], size, child.one)
                upper.least, upper.most = child.least, child.most
                child.part = part[same:]
                upper.below[part[same]] = child
                node.below[ordered[at]] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            if child.one is not None and self.find(child.one) != self.find(me):
                child.one = None
            node, at = child, at + same
        node.ends.append(me)


def _join_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all similar classes of a bucket, one for each class that is not the first of its kind.

    The sets come from rare to frequent; from the other end, copies of a text share long beginnings.
    Classes of one ``component`` are connected already.
    """
    bucket = bucket.sort_values(["class"])
    tree, first = PrefixTree(), {}
    for ordered, component in zip(bucket["shingles"], bucket["component"], strict=True):
        me = tree.add(tuple(ordered[::-1].tolist()), first.get(component))
        first.setdefault(component, me)
    classes = bucket["class"].to_numpy()
    roots = classes[[tree.find(i) for i in range(len(classes))]]
    found = pd.DataFrame({"a": classes, "b": roots})
    return found[found["a"] != found["b"]]


def _bucket_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within each bucket of ``members`` (owner, class, component); crowded buckets are compared in pairs of parts."""
    parts = members.groupBy("owner").agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))
    members = members.join(parts, "owner", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = materialize(members.select("owner", "class", "component", F.inline(others)), "placed")
    # the sets are by far the larger side, so they should move only once, to their buckets
    placed = sets.select("class", "shingles").join(broadcast_if_small(placed, placed.count(), 1_000_000), "class")
    return materialize(placed.groupBy("owner", "i", "j").applyInPandas(_join_bucket, "a long, b long"), "links")


def group_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id_col, n_shingles, component_id)`` for each row of ``df``.

    ``component_id`` is the least id that links lead to, the row's own included. Null, empty and
    blank texts have no shingles and stay alone. Rows with equal texts, repeated rows among them,
    are always linked; null ids are never the least unless a group has no other. An empty table
    gives an empty one; further columns are ignored.
    """
    return similar_rows(df, id_col, text_col).select(id_col, "n_shingles", "component_id")


def similar_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``group_similar`` with their ``row`` key (null texts as empty ones) and ``component``.

    ``component`` tells groups apart whatever their ids are; it is null for texts without shingles.
    """
    docs = id_and_text(df, id_col, text_col)
    docs = docs.select(row_key(id_col, text_col).alias("row"), id_col, text_col)
    signed = materialize(_signatures(docs, id_col), "signatures")

    # 48 bits of a hash tell shingles apart well enough here: two that are taken for one only keep a class in
    alone = _alone(signed.where("n > 0").select("class", F.explode("first").alias("shingle")).withColumn("shingle", F.shiftright("shingle", 16)))
    classes = signed.where("n > 0").groupBy("class").agg(
        F.min("n").alias("n"), F.min(F.size("first")).alias("n_first"), F.min("row").alias("row")
    )
    classes = classes.join(alone, "class", "left").where(
        100 * 100 * (F.col("n_first") - F.coalesce("n_alone", F.lit(0))) >= SPARE * SIMILARITY * F.col("n")
    )
    classes = materialize(classes.select("class", "row"), "classes")

    wanted = broadcast_if_small(classes, classes.count(), 1_000_000)
    sets = materialize(_sets(docs.join(wanted, "row").select("class", text_col)), "sets")
    alone = _alone(sets.select("class", F.explode("shingles").alias("shingle")))
    possible = sets.select("class", F.size("shingles").alias("n")).join(alone, "class", "left")
    possible = possible.where(100 * (F.col("n") - F.coalesce("n_alone", F.lit(0))) >= SIMILARITY * F.col("n"))
    possible = materialize(possible.select("class"), "possible")
    sets = sets.join(broadcast_if_small(possible, possible.count(), 1_000_000), "class")
    sets = materialize(_ranked(sets), "ranked")

    entries = sets.select("class", F.explode("prefix").alias("shingle"))
    owners = entries.groupBy("shingle").agg(F.min("class").alias("owner"), F.max("class").alias("last")).where("owner < last")
    members = materialize(entries.join(owners, "shingle").groupBy("owner", "class").agg(F.count("*").alias("shared")), "members")
    closest = members.groupBy("class").agg(F.max_by("owner", F.struct("shared", "owner")).alias("owner"))
    links = _bucket_links(closest.withColumn("component", F.col("class")), sets)

    found = connected_components(links).withColumnRenamed("node", "class")
    members = members.select("owner", "class").join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    members = materialize(members, "members")
    apart = members.groupBy("owner").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    links = links.union(_bucket_links(members.join(apart, "owner", "left_semi"), sets))

    component = connected_components(links).withColumnRenamed("node", "class")
    ids = signed.where("n > 0").groupBy("class").agg(F.min(id_col).alias("least"))
    named = ids.join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(least, "component").select("class", "component", "component_id"), "components")
    return (
        signed.select("row", id_col, "n", F.when(F.col("n") > 0, F.col("class")).alias("class")).join(named, "class", "left")
        .select(
            "row", id_col, F.col("n").alias("n_shingles"), "component",
            F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id"),
        )
    )
