"""Content-addressed web archive: every distinct payload once, exact record headers apart.

``payloads`` holds each payload under its SHA-256 digest, ``headers`` the WARC header of every
record. Records are put together again by joining the two on the digest, and a payload counts
only if its bytes still have that digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks in a value are written as in URLs."""
    safe = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def write_archive(
    pages: DataFrame, path: str, least_shared: int = 100, captured: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> None:
    """Write a WARC record for every row of ``pages`` under ``path``, which must not exist.

    Of records that share a payload of ``least_shared`` bytes or more, the one with the least id
    is a response and the others are revisits of it; all others are responses. A null payload is
    an empty one, a null URL leaves its header line out, rows that repeat an id are records of
    their own, and an empty table gives an empty archive. Further columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    stored = records.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_records"), F.first("payload").alias("payload")
    )
    stored.write.mode("errorifexists").parquet(f"{path}/payloads")

    shared = (
        pages.sparkSession.read.parquet(f"{path}/payloads")
        .where((F.col("n_records") > 1) & (F.octet_length("payload") >= least_shared))
        .select("digest", "first_id")
    )
    records = records.select("id", "url", "digest", F.octet_length("payload").alias("n_bytes")).join(shared, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn(F.col("id"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    )
    records.select(header.alias("header")).write.mode("errorifexists").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, its fields read from its header and its payload joined by digest.

    Columns: ``record_id`` and ``refers_to`` (ids as strings, null where there is none),
    ``record_type``, ``url``, ``header``, ``payload_digest`` and ``payload_bytes`` (of the stored
    bytes) and ``payload``, also for revisits. ``payload`` is only read and moved when it is used.
    Fails if stored bytes do not have the digest they are filed under.
    """
    line = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    page = lambda column: F.nullif(F.regexp_extract(column, "^<urn:page:(.*)>$", 1), F.lit(""))
    headers = spark.read.parquet(f"{path}/headers").select(
        page(line("WARC-Record-ID")).alias("record_id"),
        line("WARC-Type").alias("record_type"),
        page(line("WARC-Refers-To")).alias("refers_to"),
        F.nullif(line("WARC-Target-URI"), F.lit("")).alias("url"),
        F.regexp_extract(line("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("digest"),
        "header",
    )
    found = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("stored payload is damaged: "), F.col("digest")))
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        F.when(found == F.col("digest"), found).otherwise(damaged).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    return headers.join(payloads, "digest").drop("digest")


def rebuild_records(records: DataFrame) -> DataFrame:
    """Add the full text of each record as column ``record``: header, blank line and, for responses, the payload.

    Fails if what follows the blank line does not have the length and digest that the header states.
    """
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    head = F.substring_index("record", CRLF * 2, 1)
    found = F.substring(F.col("record").cast("binary"), F.octet_length(head) + 5, F.octet_length("record"))
    stated = lambda pattern: F.regexp_extract(head, pattern, 1)
    whole = (F.octet_length(found).cast("string") == stated(r"\r\nContent-Length: (\d+)$")) & (
        (F.col("record_type") != "response") | (F.sha2(found, 256) == stated(r"\r\nWARC-Payload-Digest: sha256:(\w+)"))
    )
    damaged = F.raise_error(F.concat(F.lit("record does not match its header: "), head)).cast("boolean")
    return records.withColumn("record", F.concat("header", F.lit(CRLF), block)).where(F.when(whole, True).otherwise(damaged))


def warc_text(records: DataFrame) -> DataFrame:
    """The full text of each record as the only column, ``record``.

    Written with ``option("lineSep", "\\r\\n\\r\\n").text(...)`` they form valid WARC files.
    """
    return rebuild_records(records).select("record")
