"""Price jobs: ingest stored price documents and pages, baskets, city comparisons,
the cost-of-living index and location-adjusted pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.pay import as_number
from paylens.functions.text import fold_gender, price_city
from paylens.operators import prices as ops
from paylens.operators.ranking import latest_per_key
from paylens.operators.reports import gap_ratio
from paylens.plans.current import load_current
from paylens.plans.sql_common import CURRENT_SQL, FOLD_GENDER_SQL
from paylens.sources import prices as src
from paylens.sources import versions
from paylens.session import materialize, scratch_path
from paylens.sources.tables import read_table


def latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city key, the parseable document with latest written_at, then largest doc_id."""
    parsed = src.parse_documents(read_table(spark, data_dir, "price_docs"))
    by_city = src.document_cities(parsed, ["doc_id", "written_at"])
    return latest_per_key(by_city, ["city"], ["written_at", "doc_id"])


def ingest_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city, category and item from each city's latest readable document."""
    flat = src.flatten_documents(latest_documents(spark, data_dir), ["doc_id"])
    return flat.select(*src.PRICE_COLUMNS, "doc_id")


def price_document_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that parse and that do not (unparseable ones are skipped)."""
    parsed = src.parse_documents(read_table(spark, data_dir, "price_docs"))
    return parsed.agg(F.count(F.lit(1)).alias("documents"),
                      F.count("parsed").alias("parsed"),
                      F.count(F.when(F.col("parsed").isNull(), 1)).alias("unparseable"))


def document_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_price_documents(spark, data_dir).select(*src.PRICE_COLUMNS)


def price_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the consumer, rent and combined baskets for every city with prices."""
    out = ops.with_basket_kinds(document_prices(spark, data_dir))
    return out.select("kind", "city", "category", "position", "item", "cost")


def city_price_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer-basket item prices of every ordered pair of cities as percentage differences."""
    basket = ops.with_basket_kinds(document_prices(spark, data_dir), {"consumer": ops.CONSUMER})
    pairs = ops.price_pairs(basket)
    return pairs.select("city_a", "city_b", "category", "item", "cost_a", "cost_b", "pct_diff")


def cost_of_living_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean percentage price difference per basket kind and ordered city pair."""
    pairs = ops.price_pairs(ops.with_basket_kinds(document_prices(spark, data_dir)))
    return ops.cost_index(pairs).select("kind", "city_a", "city_b", "mean_pct_diff", "item_count")


def consumer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_of_living_index(spark, data_dir).where(F.col("kind") == "consumer")


def location_adjusted_frame(spark: SparkSession, data_dir: str, extra: list[str] = ()) -> DataFrame:
    """Current employees with pct_diff, adjusted_pay and adjusted_package (consumer basket)."""
    cur = load_current(spark, data_dir, ["location", "ft_pay_amount", "total_bonus_amount", *extra])
    employers = read_table(spark, data_dir, "employers").select(
        "employer_id", F.lower(F.trim("reference_city")).alias("_reference"))
    cur = (cur.join(employers, on="employer_id", how="left")
           .withColumn("city", price_city("location")))
    adj = ops.adjust_for_location(cur, consumer_index(spark, data_dir), "_reference", "city",
                                  "ft_pay_amount")
    bonus = F.coalesce(as_number("total_bonus_amount"), F.lit(0.0))
    return adj.withColumn("adjusted_package", F.col("adjusted_pay") + bonus).drop("_reference")


def location_adjusted_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time salary adjusted by the consumer cost-of-living difference to the reference city."""
    return location_adjusted_frame(spark, data_dir).select(
        "employer_id", "payroll_number", "city", "pct_diff", "ft_pay_amount", "adjusted_pay",
        "adjusted_package")


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee locations whose city has no price data, so their salaries stay unadjusted."""
    parsed = src.parse_documents(read_table(spark, data_dir, "price_docs"))
    priced = src.document_cities(parsed, []).select("city").distinct()
    cur = load_current(spark, data_dir, ["location"]).withColumn("city", price_city("location"))
    missing = cur.join(priced, on="city", how="left_anti")
    return (missing.groupBy("employer_id", "location")
            .agg(F.first("city").alias("city"), F.count(F.lit(1)).alias("employees")))


def adjusted_pay_gap_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's to men's mean package after the cost-of-living adjustment, per employer."""
    adj = location_adjusted_frame(spark, data_dir, extra=["gender"]).withColumn(
        "gender", fold_gender("gender"))
    adj = adj.where(F.col("gender").isNotNull() & F.col("adjusted_package").isNotNull())
    out = gap_ratio(adj, ["employer_id"], {"": "adjusted_package"},
                    mean_name="{g}_mean", ratio_name="ratio")
    return out.select("employer_id", "females", "males", "female_mean", "male_mean", "ratio")


def latest_valid_pages(pages: DataFrame) -> DataFrame:
    """Per city (requested_city trimmed, lower-cased), the latest page without 'Cannot'."""
    valid = (pages.where(src.page_is_valid("html"))
             .withColumn("city", F.lower(F.trim("requested_city"))))
    return latest_per_key(valid, ["city"], ["fetched_at", "page_id"])


def extract_price_pages(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Item prices per city and category from each city's latest non-rejected page.

    They replace the price table stored under ``out_path`` (by default a new one); readers see the earlier
    table until the new one is complete.
    """
    latest = latest_valid_pages(read_table(spark, data_dir, "price_pages"))
    out = src.extract_page_prices(latest, ["city", "page_id"])
    return versions.replace(out.select(*src.PRICE_COLUMNS, "page_id"), out_path or scratch_path(spark, "page-prices"))


def export_price_documents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One JSON price document per city, nested from the extracted page prices, and written
    as one text file per city folder under ``out_path`` (a new folder)."""
    docs = materialize(src.nest_documents(extract_price_pages(spark, data_dir)), "price-documents")
    src.write_documents(docs, out_path or scratch_path(spark, "price-documents-export"))
    return docs


# Reference SQL (DuckDB).
_DOCS_SQL = """
docs AS (
  SELECT doc_id, written_at, k AS city, json_extract(body, '$."' || k || '"') AS cats
  FROM (SELECT *, unnest(json_keys(body)) AS k FROM price_docs WHERE json_valid(body))),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY written_at DESC, doc_id DESC) rn
                 FROM docs) WHERE rn = 1),
cats AS (
  SELECT doc_id, city, unnest(json_keys(c)) AS category, c
  FROM (SELECT doc_id, city, unnest(cats::JSON[]) AS c FROM latest)),
entries AS (
  SELECT doc_id, city, category, unnest(range(1, json_array_length(arr)::BIGINT + 1)) AS position, arr
  FROM (SELECT doc_id, city, category, json_extract(c, '$."' || category || '"') AS arr FROM cats)),
prices AS (
  SELECT city, category, position::INT AS position,
    json_extract_string(arr, '$[' || (position - 1) || '].Type') AS item,
    CASE WHEN json_type(arr, '$[' || (position - 1) || '].Cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN json_extract(arr, '$[' || (position - 1) || '].Cost')::DOUBLE END AS cost,
    json_extract_string(arr, '$[' || (position - 1) || '].Range') AS price_range, doc_id
  FROM entries)"""

INGEST_PRICE_DOCUMENTS_SQL = "WITH " + _DOCS_SQL + "\nSELECT * FROM prices"

_KINDS_SQL = """,
kinds AS (
  SELECT 'consumer' AS kind, unnest(['Restaurants', 'Markets', 'Clothing And Shoes', 'Transportation',
    'Sports And Leisure', 'Utilities (Monthly)', 'Childcare']) AS category
  UNION ALL SELECT 'rent', 'Rent Per Month'
  UNION ALL SELECT 'combined', unnest(['Restaurants', 'Markets', 'Clothing And Shoes', 'Transportation',
    'Sports And Leisure', 'Utilities (Monthly)', 'Childcare', 'Rent Per Month'])),
basket AS (SELECT k.kind, p.* FROM prices p JOIN kinds k USING (category)),
firsts AS (SELECT kind, city, category, item, arg_min(cost, position) AS cost
           FROM basket GROUP BY ALL),
pairs AS (
  SELECT a.kind, a.city AS city_a, b.city AS city_b, a.category, a.item, a.cost AS cost_a,
    b.cost AS cost_b, 100 * a.cost / b.cost - 100 AS pct_diff
  FROM firsts a JOIN firsts b ON a.kind = b.kind AND a.category = b.category AND a.item = b.item
  WHERE a.city <> b.city AND a.cost IS NOT NULL AND b.cost IS NOT NULL AND b.cost <> 0),
idx AS (SELECT kind, city_a, city_b, avg(pct_diff) AS mean_pct_diff, count(*) AS item_count
        FROM pairs GROUP BY ALL)"""

PRICE_BASKET_SQL = "WITH " + _DOCS_SQL + _KINDS_SQL + """
SELECT kind, city, category, position, item, cost FROM basket"""

CITY_PRICE_COMPARE_SQL = "WITH " + _DOCS_SQL + _KINDS_SQL + """
SELECT city_a, city_b, category, item, cost_a, cost_b, pct_diff FROM pairs WHERE kind = 'consumer'"""

COST_OF_LIVING_INDEX_SQL = "WITH " + _DOCS_SQL + _KINDS_SQL + "\nSELECT * FROM idx"

_CITY_SQL = """lower(split_part(CASE WHEN location IS NULL THEN NULL
  WHEN strpos(location, '-') > 0 THEN split_part(location, ' ', 1)
  ELSE string_split(location, ' ')[-1] END, ' ', 1))"""

_ADJUSTED_SQL = "WITH " + _DOCS_SQL + _KINDS_SQL + "," + CURRENT_SQL + """,
emp AS (SELECT c.*, """ + _CITY_SQL + """ AS city, lower(trim(e.reference_city)) AS ref
        FROM cur c LEFT JOIN employers e USING (employer_id)),
adj AS (
  SELECT emp.*, CASE WHEN ref = city THEN 0.0 ELSE i.mean_pct_diff END AS pct_diff
  FROM emp LEFT JOIN (SELECT * FROM idx WHERE kind = 'consumer') i
    ON i.city_a = emp.ref AND i.city_b = emp.city),
out AS (
  SELECT employer_id, payroll_number, city, pct_diff, ft_pay_amount, gender,
    CASE WHEN pct_diff IS NULL THEN ft_pay_amount ELSE ft_pay_amount * (1 + pct_diff / 100) END AS adjusted_pay,
    CASE WHEN pct_diff IS NULL THEN ft_pay_amount ELSE ft_pay_amount * (1 + pct_diff / 100) END
      + coalesce(try_cast(total_bonus_amount AS DOUBLE), 0) AS adjusted_package
  FROM adj)"""

LOCATION_ADJUSTED_PAY_SQL = _ADJUSTED_SQL + """
SELECT employer_id, payroll_number, city, pct_diff, ft_pay_amount, adjusted_pay, adjusted_package FROM out"""

ADJUSTED_PAY_GAP_BY_EMPLOYER_SQL = _ADJUSTED_SQL + """,
g AS (SELECT *, """ + FOLD_GENDER_SQL + """ AS g FROM out WHERE adjusted_package IS NOT NULL),
s AS (SELECT employer_id, count(*) FILTER (WHERE g = 'Female') AS females,
        count(*) FILTER (WHERE g = 'Male') AS males,
        avg(adjusted_package) FILTER (WHERE g = 'Female') AS female_mean,
        avg(adjusted_package) FILTER (WHERE g = 'Male') AS male_mean
      FROM g WHERE g IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN male_mean <> 0 THEN female_mean / male_mean END AS ratio FROM s"""

UNMATCHED_LOCATIONS_SQL = "WITH " + _DOCS_SQL + "," + CURRENT_SQL + """,
emp AS (SELECT employer_id, location, """ + _CITY_SQL + """ AS city FROM cur)
SELECT employer_id, location, any_value(city) AS city, count(*) AS employees
FROM emp WHERE city IS NULL OR city NOT IN (SELECT city FROM docs)
GROUP BY ALL"""

_LIMITS_SQL = "CASE category " + " ".join(
    f"WHEN '{name}' THEN {n}" for name, n in src.CATEGORY_ROWS) + " END"

EXTRACT_PRICE_PAGES_SQL = """
WITH valid AS (
  SELECT page_id, lower(trim(requested_city)) AS city, fetched_at, html FROM price_pages
  WHERE NOT contains(regexp_extract(html, '(?is)<title>(.*?)</title>', 1), 'Cannot')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, page_id DESC) rn
                 FROM valid) WHERE rn = 1),
secs AS (
  SELECT page_id, city, unnest(l[2:]) AS s
  FROM (SELECT page_id, city, string_split(html, '<div class="category_title">') AS l FROM latest)),
cats AS (
  SELECT page_id, city, trim(regexp_extract(s, '(?s)^(.*?)</div>', 1)) AS category,
         regexp_extract_all(s, '(?is)(<tr>\\s*<td.*?</tr>)', 1) AS rows_ FROM secs),
lim AS (SELECT *, """ + _LIMITS_SQL + """ AS n FROM cats),
r AS (
  SELECT page_id, city, category, i AS position,
         regexp_extract_all(rows_[i], '(?is)<td[^>]*>(.*?)</td>', 1) AS cells
  FROM (SELECT *, unnest(range(1, least(len(rows_), n) + 1)) AS i FROM lim WHERE n IS NOT NULL))
SELECT city, category, position::INT AS position, trim(cells[1]) AS item,
  CASE WHEN contains(cells[2], '£')
       THEN try_cast(replace(regexp_extract(trim(cells[2]), '^(\\S*)', 1), ',', '') AS DOUBLE) END AS cost,
  trim(cells[3]) AS price_range, page_id
FROM r"""
