"""Secrets in texts, judged by how many owners share them.

Patterns find candidates. A value that occurs under many owners is a copied example; one that
few owners hold looks live. Only hashes of the values are counted across the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import row_key
from paylens.session import materialize

#: Kind to (pattern, group that holds the value, least length of that group), in the order of kinds.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Further formats, reported only while their value looks live.
OWNED_KINDS = {
    "issued": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})", 0, 20),
    "jwt": (r"\beyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 20),
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 60),
}
EXAMPLE_OWNERS = 3
KINDS = [*BASE_KINDS, *OWNED_KINDS]


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind: leftmost non-overlapping matches, those with too short a value left out.

    What lies between the matches gives their places: ``split`` returns the gaps in order.
    """
    pattern, group, least = {**BASE_KINDS, **OWNED_KINDS}[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>))")

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        value = F.regexp_extract(pair["hit"], pattern, group)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        found = F.when(F.length(value) >= least, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    found = F.aggregate(pairs, empty, step)["found"]
    return F.when(F.size(hits) > 0, F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"),
        F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value"),
    )))


def find_secrets(
    df: DataFrame, example_owners: int = EXAMPLE_OWNERS, id_col: str = "doc_id", owner_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """One row ``(id_col, row, spans)`` for each row of ``df``.

    ``spans`` lists ``(start, rank, end, kind, value, n_owners, n_documents, live)`` by start and
    kind: places in code points with the end exclusive, a hash of the value, and how many owners
    and documents hold that value. ``live`` is false for values with ``example_owners`` owners or
    more; spans of ``OWNED_KINDS`` are listed only while live. ``row`` is the ``row_key`` of the row.
    Null and empty texts have no spans; rows without an owner count as documents of one owner;
    repeated rows get the same spans and count once; further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(F.col(id_col), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), text.alias(text_col))
    kinds = F.array(*(_spans(F.col(text_col), kind) for kind in KINDS))
    docs = docs.select(id_col, "owner", row_key(id_col, text_col).alias("row"), F.flatten(F.array_compact(kinds)).alias("spans"))
    docs = materialize(docs, "secrets")  # the texts are searched once, for counting and for the result

    candidates = docs.select("row", "owner", F.inline("spans")).distinct()
    owners = candidates.groupBy("value", "owner").agg(F.count_distinct("row").alias("n"))
    owners = owners.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_documents"))
    judged = candidates.drop("owner").distinct().join(owners, "value").withColumn("live", F.col("n_owners") < example_owners)
    kept = judged.where((F.col("rank") < len(BASE_KINDS)) | F.col("live"))
    span = F.struct("start", "rank", "end", "kind", "value", "n_owners", "n_documents", "live")
    by_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("judged"))
    listed = docs.select(id_col, "row", "spans").join(by_row, "row", "left")
    none = F.filter(F.array(F.struct(*(F.lit(None).cast(by_row.schema["judged"].dataType.elementType[name].dataType).alias(name) for name in ("start", "rank", "end", "kind", "value", "n_owners", "n_documents", "live")))), lambda x: F.lit(False))
    return listed.select(id_col, "row", F.coalesce("judged", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def redact(df: DataFrame, found: DataFrame, mark: str = "[SECRET]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every span of ``found`` replaced by ``mark``; overlapping spans give one mark. Other rows stay as they are."""
    spans = found.where(F.size("spans") > 0).groupBy("row").agg(F.first("spans").alias("__spans"))
    text = F.col(text_col)

    def step(so_far: Column, span: Column) -> Column:
        fresh = F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(mark))
        out = F.when(span["start"] >= so_far["at"], fresh).otherwise(so_far["out"])
        return F.struct(out.alias("out"), F.greatest(so_far["at"], span["end"]).alias("at"))

    done = F.aggregate("__spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step)
    clean = F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    keyed = df.withColumn("__row", row_key(id_col, text_col))
    joined = keyed.join(spans.withColumnRenamed("row", "__row"), "__row", "left")
    return joined.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(clean)).select(df.columns)
