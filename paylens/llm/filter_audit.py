"""How quality filters interact: what each removes at its place in a chain, and its fair share of all removals.

Every document becomes a bit mask of the filters it fails, and only the counts of equal masks go on.
From them the removals of all coalitions (sets of filters) are tabulated. The difference between two
coalitions is what one filter removes at one step, so no order of filters needs the documents again.
The fair shares (Shapley values) are the exact solution of the kernel-weighted least squares that must
add up to all removals, in fractions.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from paylens.llm.texts import map_batches

MEASURES = ("n_chars", "n_words", "n_distinct", "n_capitals", "n_symbols")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Filter letter to its failure condition, in bit order. ``is_copy`` means that a smaller id has the same text.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def _measure(text: str) -> tuple:
    data = text.encode()
    words = data.split()
    return (
        hashlib.blake2b(data, digest_size=16).digest(),
        len(text),
        len(words),
        len(set(words)),
        len(data) - len(data.translate(None, CAPITALS)),
        len(data) - len(data.translate(None, SYMBOLS)),
    )


def measure(df: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``(id, part, digest, *MEASURES)`` of every row; null texts and parts count as empty."""
    empty = F.lit("")
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), empty).alias("part"), F.coalesce(F.col(text_col), empty).alias("text"))
    measured = [StructField("digest", BinaryType()), *(StructField(name, LongType()) for name in MEASURES)]
    schema = StructType([rows.schema["id"], StructField("part", StringType()), *measured])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, *found = zip(*map(_measure, batch.column(2).to_pylist()), strict=True)
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(digests, pa.binary()), *(pa.array(x, pa.int64()) for x in found)], names=schema.names
        )

    return map_batches(rows, run, schema)


def count_failures(
    df: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
) -> DataFrame:
    """Documents for each ``(part, failed, good, toxic)``; bit i of ``failed`` is set where filter i fails.

    ``labels`` holds ``quality`` and ``toxic`` of some ids; an id labelled more than once counts as good
    or toxic if any of its labels says so. Rows with a null id have no label, count as copies of any row
    with an id and the same text, and not as copies of one another. Rows that share an id and a text are
    no copies of one another either. An empty table gives an empty one; further columns are ignored.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    measured = measure(df, id_col, text_col, part_col).join(marks, "id", "left").fillna(False, ["good", "toxic"])

    # equal texts have equal measurements, so a group of copies shrinks to one row for each part and label
    kinds = ["digest", "part", "good", "toxic", *MEASURES]
    by_id = measured.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "n"))
    texts = by_id.groupBy(*kinds).agg(F.sum("n").alias("n"), first.alias("first"))
    least = F.min(F.struct("first.no_id", "first.id")).over(Window.partitionBy("digest"))
    is_first = (F.col("least.no_id") == F.col("first.no_id")) & F.col("least.id").eqNullSafe(F.col("first.id"))
    texts = texts.withColumn("least", least).withColumn("n_first", F.when(is_first, F.col("first.n")).otherwise(0))
    split = F.array(*(
        F.struct(F.lit(copy).alias("is_copy"), n.alias("n_docs")) for copy, n in ((False, F.col("n_first")), (True, F.col("n") - F.col("n_first")))
    ))
    bits = [F.when(F.expr(failed), 1 << i).otherwise(0) for i, failed in enumerate(filters.values())]
    return (
        texts.select("part", "good", "toxic", *MEASURES, F.inline(split))
        .where("n_docs > 0")
        .groupBy("part", sum(bits[1:], bits[0]).alias("failed"), "good", "toxic")
        .agg(F.sum("n_docs").alias("n_docs"))
    )


def fair_shares(value: list[int], n: int) -> list[Fraction]:
    """Shapley values of ``n`` players; ``value[s]`` is the worth of the coalition whose members are the bits of s.

    Minimises the squared error of additive shares over all coalitions, each weighted by the Shapley
    kernel, under the constraint that the shares add up to the worth of all players together.
    """
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]  # normal equations, the constraint last, right side in the last column
    for members in range(1, 2**n - 1):
        inside = [i for i in range(n) if members >> i & 1]
        weight = Fraction(n - 1, comb(n, len(inside)) * len(inside) * (n - len(inside)))
        for i in inside:
            rows[i][-1] += weight * value[members]
            for j in inside:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(value[-1])
    for i in range(n + 1):
        pivot = next(j for j in range(i, n + 1) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(n + 1):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i], strict=True)]
    return [row[-1] for row in rows[:n]]


def _report(part: str, counts: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """Every order of the filters, step by step, for one part."""
    n, n_docs = len(names), counts["n_docs"].to_numpy()
    fails = (np.arange(2**n)[:, None] & counts["failed"].to_numpy()) != 0  # of each coalition, which masks it removes
    removed, good, toxic = ((fails @ (n_docs * keep)).tolist() for keep in (1, counts["good"].to_numpy(), counts["toxic"].to_numpy()))
    shares, total, every = fair_shares(removed, n), int(n_docs.sum()), 2**n - 1
    rows = []
    for order in permutations(range(n)):
        name, before = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((
                part, name, step, total - removed[after], here, removed[1 << i] - here, removed[every] - removed[every ^ 1 << i],
                good[after] - good[before], toxic[after] - toxic[before], int(shares[i] * factorial(n)),
            ))
            before = after
    return pd.DataFrame(rows)


def audit_filters(counts: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """The effect of each filter at each step of every order of the filters, for each part of ``count_failures``.

    ``removed`` counts documents that fall here, ``redundant`` those that fail the filter but fell earlier,
    ``unique_fails`` those that fail no other filter. ``shapley`` is the fair share times the number of
    orders, which makes it the whole number of documents that the filter removes over all orders.
    """
    names = list(filters)

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _report(key[0], group, names)

    # at most one row for each mask and pair of labels reaches a group
    return counts.groupBy("part").applyInPandas(run, REPORT)
