"""Benchmark passages in documents, found by a prefix-filtered join.

Each item is cut into windows of ``WINDOW`` words. A window can only occur where its rarest word
does, so that word alone (its prefix in order of rarity) is looked up among the document words.
A candidate must leave room for the whole window before and after it, and is then compared word
by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import broadcast_if_small, row_key
from paylens.session import materialize

WINDOW = 13
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words after lower-casing A-Z; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # lower() is faster and does the same there
    return F.regexp_extract_all(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER)), F.lit(WORD), F.lit(0))


def item_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows ``(window, items)``; an item of fewer words than ``WINDOW``, but not none, is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("words", start, WINDOW))
    return (
        items.where(F.size("words") > 0).select("item", F.explode(windows).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
    )


def find_passages(
    df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row ``(id_col, row, n_words, n_hit, items)`` for each row of ``df``.

    ``n_hit`` counts the words inside any occurrence of a window, each once, ``items`` lists the
    benchmark items with occurring windows as sorted strings. Texts without words, null texts and an
    empty benchmark give no hits. Items without an id still mark words but are not listed; items that
    share an id count as one. Repeated rows get the same result; further columns are ignored.
    """
    words = df.select(F.col(id_col), row_key(id_col, text_col).alias("row"), words_of(F.col(text_col)).alias("words"))
    # Cut once and stored: the words are read twice below, their number once more.
    docs = materialize(words.withColumn("n_words", F.size("words").cast("long")), "document-words")
    words = docs.select("row", "words")

    windows = materialize(item_windows(benchmark, item_col, item_text_col), "windows")
    n_windows = windows.count()
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    used = broadcast_if_small(vocabulary, n_windows)
    rarity = words.select(F.explode("words").alias("word")).join(used, "word").groupBy("word").agg(F.count("*").alias("n"))

    ranked = windows.select("window", F.posexplode("window").alias("offset", "word")).join(rarity, "word", "left")
    rarest = ranked.groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("prefix")
    )
    prefixes = materialize(rarest.where("prefix.n > 0").select("window", "prefix.word", "prefix.offset"), "prefixes")

    placed = words.select("row", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    occurs = (
        placed.join(broadcast_if_small(prefixes, n_windows), "word")
        .where((start >= 0) & (start + F.size("window") <= F.size("words")))
        .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
        .select("row", "window", start.alias("start"), (start + F.size("window")).alias("end"))
    )
    occurs = materialize(occurs.distinct(), "passages")
    hits = occurs.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def step(so_far: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["end"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(span["end"], so_far["end"]).alias("end"))

    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]
    hits = hits.select("row", covered.cast("long").alias("n_hit"))
    named = occurs.select("row", "window").distinct().join(broadcast_if_small(windows, n_windows), "window")
    named = named.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        docs.select(id_col, "row", "n_words")
        .join(hits.join(named, "row", "left"), "row", "left")
        .select(
            id_col, "row", "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
