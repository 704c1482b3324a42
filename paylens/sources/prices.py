"""Price sources: stored JSON price documents and stored cost-of-living web pages.

Documents are ``{city: [{category: [{"Type", "Cost", "Range"}]}]}``; pages carry a
``<title>`` and, per category heading, table rows of (item, cost, range).  Both are
flattened to one row per (city, category, position) with JVM-side JSON and regex
functions.  Nesting back into documents is the inverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Category headings of the price pages and how many rows each contributes, in page order.
CATEGORY_ROWS = [
    ("Restaurants", 8), ("Markets", 19), ("Transportation", 8), ("Utilities (Monthly)", 3),
    ("Sports And Leisure", 8), ("Childcare", 2), ("Clothing And Shoes", 4),
    ("Rent Per Month", 4), ("Buy Apartment Price", 2), ("Salaries And Financing", 2),
]
CATEGORY_ORDER = [name for name, _ in CATEGORY_ROWS]

DOCUMENT_SCHEMA = ("map<string, array<map<string, array<struct<Type: string, Cost: variant, "
                   "Range: string>>>>>")
_NUMERIC_VARIANTS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]
PRICE_COLUMNS = ["city", "category", "position", "item", "cost", "price_range"]


def _variant_number(v: Column) -> Column:
    """The value as a double when the JSON value is a number, else NULL."""
    kind = F.schema_of_variant(v)
    is_number = kind.isin(_NUMERIC_VARIANTS) | kind.startswith("DECIMAL")
    return F.when(v.isNotNull() & is_number, F.try_variant_get(v, "$", "double"))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``parsed`` (the document as a map, NULL when the text does not parse)."""
    return docs.withColumn("parsed", F.from_json(F.col(body), DOCUMENT_SCHEMA))


def document_cities(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per parseable document and top-level city key (city as written)."""
    return (parsed.where(F.col("parsed").isNotNull())
            .select(*keep, F.explode("parsed").alias("city", "_categories")))


def flatten_documents(by_city: DataFrame, keep: list[str]) -> DataFrame:
    """(city, _categories) rows to one row per entry with a 1-based position per category."""
    cats = by_city.select(*keep, "city", F.explode("_categories").alias("_cat_map"))
    cats = cats.select(*keep, "city", F.explode("_cat_map").alias("category", "_entries"))
    entries = cats.select(*keep, "city", "category",
                          F.posexplode("_entries").alias("_pos", "_e"))
    return entries.select(*keep, "city", "category", (F.col("_pos") + 1).cast("int").alias("position"),
                          F.col("_e.Type").alias("item"), _variant_number(F.col("_e.Cost")).alias("cost"),
                          F.col("_e.Range").alias("price_range"))


# --- stored HTML pages --------------------------------------------------------------------

_HEADING = '<div class="category_title">'


def page_title(html: str | Column = "html") -> Column:
    h = F.col(html) if isinstance(html, str) else html
    return F.regexp_extract(h, r"(?is)<title>(.*?)</title>", 1)


def page_is_valid(html: str | Column = "html") -> Column:
    """A page counts when it has a title that does not contain 'Cannot' (case-sensitive)."""
    return ~page_title(html).contains("Cannot")


def extract_page_prices(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Per page: for each known category heading, its first N table rows as (item, cost, range).

    The page is split at category headings; inside each section the ``<tr>`` rows
    holding ``<td>`` cells are taken in order, so a section with fewer rows gives fewer.
    """
    limits = F.create_map(*[x for name, n in CATEGORY_ROWS for x in (F.lit(name), F.lit(n))])
    sections = pages.select(*keep, F.posexplode(F.split(F.col(html), _HEADING)).alias("_s", "_sec"))
    sections = sections.where(F.col("_s") > 0).select(
        *keep, F.trim(F.regexp_extract("_sec", r"(?s)^(.*?)</div>", 1)).alias("category"), "_sec")
    sections = sections.withColumn("_limit", F.element_at(limits, F.col("category"))).where(
        F.col("_limit").isNotNull())
    rows = sections.select(*keep, "category", "_limit",
                           F.posexplode(F.regexp_extract_all("_sec", F.lit(r"(?is)(<tr>\s*<td.*?</tr>)"), 1))
                           .alias("_r", "_row"))
    rows = rows.where(F.col("_r") < F.col("_limit"))
    cells = F.regexp_extract_all(F.col("_row"), F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1)
    rows = rows.withColumn("_cells", cells)
    cost_text = F.get(F.col("_cells"), 1)
    cost = F.when(cost_text.contains("£"), F.regexp_replace(
        F.regexp_extract(F.trim(cost_text), r"^(\S*)", 1), ",", "").try_cast("double"))
    return rows.select(*keep, "category", (F.col("_r") + 1).cast("int").alias("position"),
                       F.trim(F.get(F.col("_cells"), 0)).alias("item"), cost.alias("cost"),
                       F.trim(F.get(F.col("_cells"), 2)).alias("price_range"))


# --- nesting back into documents -------------------------------------------------------------

def _json_string(c: Column) -> Column:
    """A JSON string literal for a text column."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def nest_documents(prices: DataFrame) -> DataFrame:
    """One JSON document per city: categories in heading order, entries in position order.

    ``Cost`` is written as a number or null; ``Range`` is omitted when NULL.  Each
    city's rows are bounded by the fixed category list, so grouping per city is safe.
    """
    order = F.create_map(*[x for i, name in enumerate(CATEGORY_ORDER) for x in (F.lit(name), F.lit(i))])
    entry = F.to_json(F.struct(F.col("item").alias("Type"), F.col("cost").alias("Cost"),
                               F.col("price_range").alias("Range")),
                      {"ignoreNullFields": "false"})
    entry = F.regexp_replace(entry, ',"Range":null}$', "}")
    per_cat = (prices.withColumn("_entry", entry)
               .groupBy("city", "category")
               .agg(F.array_sort(F.collect_list(F.struct("position", "_entry"))).alias("_es")))
    per_cat = per_cat.select(
        "city", F.coalesce(F.element_at(order, F.col("category")), F.lit(len(CATEGORY_ORDER))).alias("_o"),
        "category",
        F.concat(F.lit("{"), _json_string(F.col("category")), F.lit(":["),
                 F.array_join(F.transform("_es", lambda s: s["_entry"]), ","), F.lit("]}")).alias("_cat"))
    docs = per_cat.groupBy("city").agg(
        F.array_sort(F.collect_list(F.struct("_o", "category", "_cat"))).alias("_cs"))
    document = F.concat(F.lit("{"), _json_string(F.col("city")), F.lit(":["),
                        F.array_join(F.transform("_cs", lambda s: s["_cat"]), ","), F.lit("]}"))
    return docs.select("city", document.alias("document"))


def write_documents(docs: DataFrame, path: str) -> None:
    """One JSON text file per city folder (``city=<name>/``), the layout the price service reads."""
    docs.repartition("city").write.mode("errorifexists").partitionBy("city").text(path)
