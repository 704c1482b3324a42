"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches. A batch looks up its line hashes in the runs stored so far, leaves out
those that are already known to be common, and adds the others as a new sorted run with the number of
documents that hold each. When a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run of
the next level, so that few runs have to be read however many batches came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from paylens.llm.texts import row_key, small_batches
from paylens.session import materialize, scratch_path

RUNS_PER_LEVEL = 3
WIDEST = 10_000  # most common lines that every task is sent; all others are looked up by a join


def line_hashes(text: str, min_chars: int = 1) -> list[bytes | None]:
    """128-bit hash of every line, without white space at its ends and with A-Z in lower case.

    Lines of fewer than ``min_chars`` characters have none.
    """
    keys = map(bytes.strip, text.encode().lower().split(b"\n"))
    if min_chars <= 1:
        return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars else None for key in keys]
    return [xxhash.xxh3_128_digest(key) if len(key.decode()) >= min_chars else None for key in keys]


class LineRuns:
    """How many documents hold each line, over all batches added so far.

    A line found in ``min_docs`` documents is common from then on and is no longer counted.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.path = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        self.written += 1
        path = f"{self.path}/{level}-{self.written}"
        counts.repartitionByRange("line").sortWithinPartitions("line").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line binary, n_docs long").parquet(*paths).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """``(line, n_docs)`` of every common line, ``n_docs`` as of when it became one."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return self.spark.createDataFrame([], "line binary, n_docs long")
        return self._merged(paths).where(F.col("n_docs") >= self.min_docs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch that holds one row for each document and each different line (column ``line``) in it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"))
        self._write(counts.join(self.common(), "line", "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1


def _split(df: DataFrame, text_col: str, min_chars: int, batches: int) -> DataFrame:
    """``(row, batch, line)`` for each row and each different line in it."""
    rows = df.select("row", F.pmod("row.hash", F.lit(batches)).cast("long").alias("batch"), text_col)
    schema = StructType([*rows.schema.fields[:2], StructField("line", ArrayType(BinaryType()))])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [list({*line_hashes(text, min_chars)} - {None}) for text in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.list_(pa.binary()))], names=schema.names)

    return rows.mapInArrow(run, schema).select("row", "batch", F.explode("line").alias("line"))


def drop_common_lines(
    df: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_lines, n_dropped, kept)`` for each row of ``df``, without the lines found in at least ``min_docs`` rows.

    Every such line goes, its first occurrence included, however often it stands in one document. The
    other lines stay as they are, joined by line breaks. Null and empty texts are one empty line, and
    blank lines are never common. Each row counts as a document, also if it repeats another or has no
    id. An empty table gives an empty one; further columns of ``df`` are ignored.
    """
    spark = df.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(row_key(id_col, text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    lines = materialize(_split(docs, "text", min_chars, batches), "lines")
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = materialize(runs.common(), "common-lines")

    # the most common lines would all meet in a few tasks of the join, so every task gets them
    widest = F.broadcast(common.orderBy(F.desc("n_docs"), "line").limit(WIDEST).select("line"))
    rest = lines.join(widest, "line", "left_anti").join(common, "line", "left_semi")
    found = lines.join(widest, "line", "left_semi").select("row", "line").union(rest.select("row", "line"))
    found = found.groupBy("row").agg(F.collect_set("line").alias("common"))
    return _without(docs.join(found, "row", "left").select("id", "text", "common"), min_chars).withColumnRenamed("id", id_col)


def _without(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every text of ``docs`` without the lines whose hashes are listed in ``common``."""
    counted = [StructField(name, LongType()) for name in ("n_lines", "n_dropped")]
    schema = StructType([docs.schema["id"], *counted, StructField("kept", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_lines, n_dropped, kept = [], [], []
            for text, common in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines = text.split("\n")
                n_lines.append(len(lines))
                if common:
                    gone = set(common)
                    lines = [line for line, key in zip(lines, line_hashes(text, min_chars), strict=True) if key not in gone]
                    text = "\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(text)
            counts = [pa.array(np.array(x, np.int64)) for x in (n_lines, n_dropped)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(kept, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)
