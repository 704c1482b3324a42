"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied later.

``measure`` stores the measurements of each document, ``ledger`` one bit for every rule it
fails. A policy is a named and versioned bit mask, so a new policy, or the question what one
rule costs, needs only bitwise arithmetic on the stored bits, not the texts.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paylens.llm.texts import map_batches

WORD_BREAKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_stutters")


#: Rule name to its failure condition, in bit order. New rules go at the end, so that stored bits keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "2 * n_upper_words > n_words",
    "stutters": "10 * n_stutters > 3 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document under one version of a policy."""

    name: str
    version: int
    rejects: tuple[str, ...]

    def mask(self) -> int:
        bits = {rule: 1 << i for i, rule in enumerate(RULES)}
        return sum(bits[rule] for rule in self.rejects)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _measure(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    visible = data.translate(None, WORD_BREAKS)
    seen: set[bytes] = set()
    n_lines = n_dup_lines = 0
    for line in data.split(b"\n"):
        if line.strip():
            n_lines += 1
            if line in seen:
                n_dup_lines += 1
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:], strict=False))
    n_repeat = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                n_repeat += i + 5 - max(i, covered)
                covered = i + 5
    return (
        len(words),
        len(visible.decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        n_dup_lines,
        n_repeat,
        n_lines,
        sum(map(bytes.isupper, words)),
        sum(map(operator.eq, words, words[1:])),
    )


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(id_col, *MEASURES)``, or ``(*keep, *MEASURES)``, for each row of ``df``, over the whole text.

    Null, empty and blank texts measure 0 throughout. Repeated rows and null ids are measured
    like any other, an empty table gives an empty one, and further columns of ``df`` are ignored.
    """
    kept = list(keep) or [id_col]
    rows = df.select(*kept, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    schema = StructType([*(df.schema[name] for name in kept), *(StructField(name, LongType()) for name in MEASURES)])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = zip(*map(_measure, batch.column(len(kept)).to_pylist()), strict=True)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in found)], names=schema.names)

    return map_batches(rows, run, schema)


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failed_rules``: bit i is set where the document fails rule i of ``RULES``."""
    bits = [F.when(F.expr(failed), 1 << i).otherwise(0).cast("long") for i, failed in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a document of the ledger is kept under ``policy``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask())) == 0


def ablation(ledger_df: DataFrame, policy: Policy) -> DataFrame:
    """For every rule of ``policy``: documents failing it, and those kept if it alone were dropped.

    The ledger shrinks to one row for each combination of failed rules before anything is compared.
    """
    combinations = (
        ledger_df.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask())).alias("failed"))
        .agg(F.count("*").alias("n"))
    )
    bits = {rule: 1 << i for i, rule in enumerate(RULES) if rule in policy.rejects}
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(bit).cast("long").alias("bit")) for rule, bit in bits.items()))
    return (
        combinations.select("failed", "n", F.inline(rows))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
