"""Peer-benchmark jobs: expected pay from peers sharing division, team or career level.

Current employees are trimmed per employer to the 5%-95% package quantiles; each
employee's expected pay is the mean of the peer means of their division, team and
career level; the difference is min-max scaled to [-1, 1] per employer and cut
into underpaid / fairly_paid / overpaid.  Reports (counts by gender, extremes,
10% status bands, gaps, fit metrics, agreement with reviewers) build on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import employee_key, fold_gender, label_key
from paylens.operators import peers
from paylens.operators.ranking import latest_per_key
from paylens.operators.reports import (classification_report, confusion_matrix, gap_ratio,
                                       regression_fit, status_counts)
from paylens.plans.current import current_packages
from paylens.session import materialize
from paylens.plans.sql_common import (FOLD_GENDER_SQL, PACKAGE_SQL, PEER_LABELS_SQL,
                                      REVIEW_LABELS_SQL)
from paylens.sources.tables import read_table

LABELS = ["underpaid", "fairly_paid", "overpaid"]
GENDERS = ["Female", "Male"]

PEER_LABEL_COLUMNS = [
    "employer_id", "payroll_number", "gender", "package", "norm_salary_division",
    "norm_salary_team", "norm_salary_career_level", "expected_pay", "pay_difference", "sd",
    "pay_label", "numeric_pay_label",
]


def trimmed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees with a package inside their employer's 5%-95% quantiles."""
    cur = materialize(current_packages(spark, data_dir, extra=["gender", *peers.PEER_ATTRIBUTES]),
                      "current-packages")
    return materialize(peers.trim_to_quantiles(cur, ["employer_id"], "package", 0.05, 0.95),
                       "trimmed-packages")


def benchmark(kept: DataFrame, lo: float = -0.6, hi: float = -0.45) -> DataFrame:
    """Peer benchmark and labels over already trimmed current employees."""
    bench = peers.peer_benchmark(kept, "employer_id", peers.PEER_ATTRIBUTES, "package")
    scaled = peers.scaled_difference(bench, "employer_id", "pay_difference", "sd")
    return peers.peer_label(scaled, "sd", lo, hi).select(*PEER_LABEL_COLUMNS)


def peer_pay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every current multi-site employee against the mean package of peers.

    The benchmarked table is written to the shared checkpoint folder and read back,
    so every report built on it starts from stored rows.
    """
    return materialize(benchmark(trimmed_packages(spark, data_dir)), "peer-pay-labels")


def write_peer_labels(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the benchmarked table to a new folder ``path`` and return it read back."""
    peer_pay_labels(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def peer_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean package per employer and value of division, team and career level."""
    means = peers.peer_means(trimmed_packages(spark, data_dir), "employer_id",
                             peers.PEER_ATTRIBUTES, "package")
    return means.select("employer_id", "attribute", "value", "peer_mean", "members")


def peer_benchmark_report(spark: SparkSession, data_dir: str,
                          labels: DataFrame | None = None) -> DataFrame:
    """Women and men paid below, near or above their peers, per employer."""
    labels = labels if labels is not None else peer_pay_labels(spark, data_dir)
    return status_counts(labels.withColumn("gender", fold_gender("gender")),
                         "employer_id", "gender", GENDERS, "pay_label", LABELS)


def extreme_pay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees furthest above their peer benchmark, and those closest to it."""
    out = peers.extreme_rows(peer_pay_labels(spark, data_dir), "employer_id", "pay_difference")
    return out.select("employer_id", "kind", "payroll_number", "pay_difference")


def peer_pay_status(spark: SparkSession, data_dir: str, t: float = 0.1) -> DataFrame:
    """Under / fair / over at a +-10% band around peer-expected pay, and direction alone."""
    df = (peer_pay_labels(spark, data_dir)
          .select("employer_id", "payroll_number", F.col("package").alias("actual"),
                  F.col("expected_pay").alias("predicted"))
          .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))
    df = peers.pay_direction(peers.pay_status(df, "actual", "predicted", t), "actual", "predicted")
    return df.select("employer_id", "payroll_number", "actual", "predicted", "status", "direction")


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's to men's mean package per employer, actual and peer-expected."""
    df = peer_pay_labels(spark, data_dir).withColumn("gender", fold_gender("gender"))
    out = gap_ratio(df.where(F.col("gender").isNotNull()), ["employer_id"],
                    {"actual": "package", "expected": "expected_pay"})
    return out.select("employer_id", "females", "males", "female_mean_actual", "male_mean_actual",
                      "female_mean_expected", "male_mean_expected", "ratio_actual",
                      "ratio_expected")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² and MSE of peer-expected pay against the actual package, per employer."""
    df = peer_pay_labels(spark, data_dir)
    return regression_fit(df, ["employer_id"], "package", "expected_pay")


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reviewer label per employee, kept only when it is a known label."""
    rev = (read_table(spark, data_dir, "pay_reviews")
           .select("employer_id", employee_key("payroll_number").alias("payroll_number"),
                   "reviewed_at", "review_id", label_key("review_label").alias("label")))
    latest = latest_per_key(rev, ["employer_id", "payroll_number"], ["reviewed_at", "review_id"])
    return latest.where(F.col("label").isin(LABELS)).select("employer_id", "payroll_number", "label")


def review_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer labels against peer-benchmark labels, all nine cells per employer."""
    pairs = (review_labels(spark, data_dir)
             .join(peer_pay_labels(spark, data_dir).where(F.col("pay_label").isNotNull()),
                   on=["employer_id", "payroll_number"], how="inner")
             .select("employer_id", F.col("label").alias("actual"),
                     F.col("pay_label").alias("predicted")))
    return confusion_matrix(pairs, ["employer_id"], "actual", "predicted", LABELS)


def review_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of peer labels against reviewer labels."""
    return classification_report(review_confusion_matrix(spark, data_dir), ["employer_id"],
                                 LABELS)


# Reference SQL (DuckDB) for the jobs above.
PEER_PAY_LABELS_SQL = "WITH " + PEER_LABELS_SQL + "\nSELECT * FROM labels"

PEER_MEANS_SQL = "WITH " + PEER_LABELS_SQL.split(",\nnormed AS")[0] + """
SELECT employer_id, attribute, value, avg(package) AS peer_mean, count(*) AS members FROM (
  SELECT employer_id, 'division' AS attribute, division AS value, package FROM kept
  UNION ALL SELECT employer_id, 'team', team, package FROM kept
  UNION ALL SELECT employer_id, 'career_level', career_level, package FROM kept)
WHERE value IS NOT NULL GROUP BY ALL"""

PEER_BENCHMARK_REPORT_SQL = "WITH " + PEER_LABELS_SQL + """,
g AS (SELECT employer_id, """ + FOLD_GENDER_SQL + """ AS gender, pay_label FROM labels),
grid AS (SELECT DISTINCT employer_id, unnest(['Female', 'Male']) AS gender FROM labels)
SELECT grid.employer_id, grid.gender,
  count(*) FILTER (WHERE g.pay_label = 'underpaid') AS underpaid,
  count(*) FILTER (WHERE g.pay_label = 'fairly_paid') AS fairly_paid,
  count(*) FILTER (WHERE g.pay_label = 'overpaid') AS overpaid
FROM grid LEFT JOIN g ON g.employer_id = grid.employer_id AND g.gender = grid.gender
GROUP BY ALL"""

EXTREME_PAY_ROWS_SQL = "WITH " + PEER_LABELS_SQL + """,
v AS (SELECT employer_id, payroll_number, pay_difference,
        max(pay_difference) OVER (PARTITION BY employer_id) AS mx,
        min(abs(pay_difference)) OVER (PARTITION BY employer_id) AS mn
      FROM labels WHERE pay_difference IS NOT NULL)
SELECT employer_id, 'max' AS kind, payroll_number, pay_difference FROM v WHERE pay_difference = mx
UNION ALL
SELECT employer_id, 'nearest_zero', payroll_number, pay_difference FROM v WHERE abs(pay_difference) = mn"""

PEER_PAY_STATUS_SQL = "WITH " + PEER_LABELS_SQL + """
SELECT employer_id, payroll_number, package AS actual, expected_pay AS predicted,
  CASE WHEN expected_pay - package > 0.1 * package THEN 'under'
       WHEN expected_pay - package < -0.1 * package THEN 'over' ELSE 'fair' END AS status,
  CASE WHEN expected_pay > package THEN 'underpaid' ELSE 'overpaid' END AS direction
FROM labels WHERE package IS NOT NULL AND expected_pay IS NOT NULL"""

GENDER_PAY_GAP_SQL = "WITH " + PEER_LABELS_SQL + """,
g AS (SELECT *, """ + FOLD_GENDER_SQL + """ AS g FROM labels),
s AS (
  SELECT employer_id,
    count(*) FILTER (WHERE g = 'Female') AS females, count(*) FILTER (WHERE g = 'Male') AS males,
    avg(package) FILTER (WHERE g = 'Female') AS female_mean_actual,
    avg(package) FILTER (WHERE g = 'Male') AS male_mean_actual,
    avg(expected_pay) FILTER (WHERE g = 'Female') AS female_mean_expected,
    avg(expected_pay) FILTER (WHERE g = 'Male') AS male_mean_expected
  FROM g WHERE g IS NOT NULL GROUP BY employer_id)
SELECT *, CASE WHEN male_mean_actual <> 0 THEN female_mean_actual / male_mean_actual END AS ratio_actual,
  CASE WHEN male_mean_expected <> 0 THEN female_mean_expected / male_mean_expected END AS ratio_expected
FROM s"""

REGRESSION_METRICS_SQL = "WITH " + PEER_LABELS_SQL + """,
r AS (SELECT employer_id, package AS a, expected_pay AS p,
        avg(package) OVER (PARTITION BY employer_id) AS ma
      FROM labels WHERE package IS NOT NULL AND expected_pay IS NOT NULL)
SELECT employer_id, count(*) AS n, avg((a - p) * (a - p)) AS mse,
  CASE WHEN sum((a - ma) * (a - ma)) <> 0
       THEN 1 - sum((a - p) * (a - p)) / sum((a - ma) * (a - ma)) END AS r2
FROM r GROUP BY employer_id"""

REVIEW_CONFUSION_MATRIX_SQL = "WITH " + PEER_LABELS_SQL + "," + REVIEW_LABELS_SQL + """,
pairs AS (SELECT r.employer_id, r.label AS actual, l.pay_label AS predicted
          FROM reviews r JOIN labels l USING (employer_id, payroll_number)
          WHERE l.pay_label IS NOT NULL),
cls AS (SELECT unnest(['underpaid', 'fairly_paid', 'overpaid']) AS c),
grid AS (SELECT e.employer_id, a.c AS actual, p.c AS predicted
         FROM (SELECT DISTINCT employer_id FROM pairs) e, cls a, cls p)
SELECT grid.employer_id, grid.actual, grid.predicted, count(pairs.actual) AS n
FROM grid LEFT JOIN pairs ON pairs.employer_id = grid.employer_id
  AND pairs.actual = grid.actual AND pairs.predicted = grid.predicted
GROUP BY ALL"""

REVIEW_CLASSIFICATION_REPORT_SQL = (
    "WITH cm AS (" + REVIEW_CONFUSION_MATRIX_SQL.replace("WITH ", "WITH ", 1) + ")" + """,
per AS (
  SELECT employer_id, c AS class,
    (SELECT sum(n) FROM cm x WHERE x.employer_id = k.employer_id AND x.actual = k.c) AS support,
    (SELECT sum(n) FROM cm x WHERE x.employer_id = k.employer_id AND x.predicted = k.c) AS predicted,
    (SELECT sum(n) FROM cm x WHERE x.employer_id = k.employer_id AND x.actual = k.c
       AND x.predicted = k.c) AS correct
  FROM (SELECT DISTINCT employer_id, actual AS c FROM cm) k),
m AS (
  SELECT employer_id, class, support,
    CASE WHEN predicted > 0 THEN correct / predicted END AS precision,
    CASE WHEN support > 0 THEN correct / support END AS recall, correct
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m),
acc AS (SELECT employer_id, sum(correct) / sum(support) AS accuracy, sum(support) AS total FROM f GROUP BY employer_id),
w AS (
  SELECT employer_id,
    sum(precision * support) / sum(support) FILTER (WHERE precision IS NOT NULL) AS wp,
    sum(recall * support) / sum(support) FILTER (WHERE recall IS NOT NULL) AS wr
  FROM f GROUP BY employer_id)
SELECT f.employer_id, f.class, f.precision, f.recall, f.f1, f.support::BIGINT AS support, acc.accuracy
FROM f JOIN acc USING (employer_id)
UNION ALL
SELECT w.employer_id, 'weighted', wp, wr,
  CASE WHEN wp + wr > 0 THEN 2 * wp * wr / (wp + wr) END, acc.total::BIGINT, acc.accuracy
FROM w JOIN acc USING (employer_id)""")
