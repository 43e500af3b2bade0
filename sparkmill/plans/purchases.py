"""Purchase analytics: cleaning, profiling and SQL views over the shop's records.

The cleaning rule (used by every later purchase job): zeros in SpendingScore and
TotalPurchases are placeholders and become the column's exact lower median,
taken over the whole raw table with the zeros included; then rows whose Age,
AnnualIncome or PurchaseAmount is NULL or zero are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.clean import (column_lower_medians, drop_sentinel_rows,
                                       impute_sentinel_median, keep_condition, rows_removed)
from sparkmill.operators.profile import (box_stats, describe_columns, head_rows,
                                         histogram_upper_edges, pearson_corr, summary_stats,
                                         table_overview)
from sparkmill.operators.quantiles import approx_quantiles
from sparkmill.sources import fs
from sparkmill.sources.tables import PURCHASE_COLUMNS, SCHEMAS, read_table

IMPUTED_COLUMNS = ["SpendingScore", "TotalPurchases"]
REQUIRED_COLUMNS = ["Age", "AnnualIncome", "PurchaseAmount"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases").select(*PURCHASE_COLUMNS)


def impute_purchases(raw: DataFrame) -> DataFrame:
    return impute_sentinel_median(raw, IMPUTED_COLUMNS, 0)


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Impute placeholder zeros, then drop rows missing age, income or amount."""
    return drop_sentinel_rows(impute_purchases(raw), REQUIRED_COLUMNS, 0)


def write_clean_table(clean: DataFrame, path: str) -> DataFrame:
    """Persist the cleaned table for later jobs and return a reader of it.

    Reading the written table back cuts the lineage, so later jobs do not
    recompute the medians and the scan.
    """
    clean.write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.schema(clean.schema).parquet(path)


# --- queries ---------------------------------------------------------------

def purchases_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower medians of the two imputed columns over the raw table."""
    med = column_lower_medians(purchases(spark, tables_dir), IMPUTED_COLUMNS)
    return spark.createDataFrame([(c, med[c]) for c in IMPUTED_COLUMNS], "column_name string, median int")


def purchases_sketch_medians(spark: SparkSession, tables_dir: str,
                             accuracy: int = 20_000) -> DataFrame:
    """One-pass sketch medians of the two imputed columns (rank error <= n / accuracy)."""
    raw = purchases(spark, tables_dir)
    row = raw.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in IMPUTED_COLUMNS])
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("median"))
                      for c in IMPUTED_COLUMNS])
    return row.select(F.inline(stack))


def purchases_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_purchases(purchases(spark, tables_dir))


def purchases_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_purchases(purchases(spark, tables_dir))


def cleaned_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table that later jobs start from.

    If the cleaning job has stored it beside the raw table (``purchases_clean``
    in ``tables_dir``), it is read from there and nothing is cleaned again. Run
    that job anew when the raw table changes.
    """
    stored = f"{tables_dir.rstrip('/')}/purchases_clean"
    if fs.exists(spark, f"{stored}/_SUCCESS"):
        return spark.read.schema(SCHEMAS["purchases"]).parquet(stored)
    return purchases_clean(spark, tables_dir)


def purchases_rows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning; imputation never removes rows, so one pass suffices."""
    return rows_removed(purchases(spark, tables_dir), keep_condition(REQUIRED_COLUMNS, 0))


def purchase_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_stats(cleaned_purchases(spark, tables_dir), "PurchaseAmount")


def purchase_amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    return histogram_upper_edges(cleaned_purchases(spark, tables_dir), "PurchaseAmount", bins,
                                 label="PurchaseAmount_Bin_Upper")


def total_purchases_quartiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 1000) -> DataFrame:
    """Sketch quartiles of TotalPurchases; no row when there is no value."""
    q = approx_quantiles(cleaned_purchases(spark, tables_dir), "TotalPurchases",
                         [0.25, 0.5, 0.75], accuracy, ["Q1", "Q2", "Q3"])
    return q.where(F.col("n") > 0).select(*[F.col(c).cast("int").alias(c) for c in ("Q1", "Q2", "Q3")])


def total_purchases_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(cleaned_purchases(spark, tables_dir), "TotalPurchases")


def amount_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pearson_corr(cleaned_purchases(spark, tables_dir), "PurchaseAmount", "SpendingScore",
                        nulls="zero")


def amount_score_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_purchases(spark, tables_dir).select("PurchaseAmount", "SpendingScore")


def sql_view_query(df: DataFrame, view: str, sql: str, **args) -> DataFrame:
    """Register ``df`` as a temporary view and run parameterised SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or None)


YOUNG_SPENDERS_SQL = ("SELECT Age, SpendingScore FROM purchases_clean "
                      "WHERE Age < :max_age AND SpendingScore {op} :score")


def young_high_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_view_query(cleaned_purchases(spark, tables_dir), "purchases_clean",
                          YOUNG_SPENDERS_SQL.format(op=">="), max_age=50, score=100)


def young_top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_view_query(cleaned_purchases(spark, tables_dir), "purchases_clean",
                          YOUNG_SPENDERS_SQL.format(op=">"), max_age=50, score=100)


def purchases_head(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in PURCHASE_COLUMNS]
    return head_rows(purchases(spark, tables_dir), n, order)


def purchases_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_columns(purchases(spark, tables_dir))


def purchases_schema_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_overview(purchases(spark, tables_dir))


# --- reference SQL (DuckDB, tables registered as views) ---------------------

PURCHASES_IMPUTED_SQL = """
WITH med AS (
  SELECT quantile_disc(SpendingScore, 0.5) AS ms, quantile_disc(TotalPurchases, 0.5) AS mt
  FROM purchases
)
SELECT CustomerID, Age, Gender, AnnualIncome,
       CAST(CASE WHEN SpendingScore = 0 THEN ms ELSE SpendingScore END AS INTEGER) AS SpendingScore,
       PurchaseCategory,
       CAST(CASE WHEN TotalPurchases = 0 THEN mt ELSE TotalPurchases END AS INTEGER) AS TotalPurchases,
       PurchaseAmount, Outcome
FROM purchases, med
"""

PURCHASES_CLEAN_SQL = f"""
SELECT * FROM ({PURCHASES_IMPUTED_SQL}) imputed
WHERE Age <> 0 AND AnnualIncome <> 0 AND PurchaseAmount <> 0
"""

PURCHASES_COLUMN_MEDIANS_SQL = """
SELECT 'SpendingScore' AS column_name, CAST(quantile_disc(SpendingScore, 0.5) AS INTEGER) AS median FROM purchases
UNION ALL
SELECT 'TotalPurchases', CAST(quantile_disc(TotalPurchases, 0.5) AS INTEGER) FROM purchases
"""

PURCHASES_ROWS_REMOVED_SQL = f"""
SELECT b.n AS rows_before, a.n AS rows_after, b.n - a.n AS rows_removed
FROM (SELECT count(*) AS n FROM purchases) b, (SELECT count(*) AS n FROM ({PURCHASES_CLEAN_SQL}) c) a
"""

PURCHASE_AMOUNT_SUMMARY_SQL = f"""
SELECT min(PurchaseAmount) AS "Min", max(PurchaseAmount) AS "Max", avg(PurchaseAmount) AS "Mean",
       quantile_disc(PurchaseAmount, 0.5) AS "Median",
       var_samp(PurchaseAmount) AS "Variance", stddev_samp(PurchaseAmount) AS "StdDev"
FROM ({PURCHASES_CLEAN_SQL}) c
"""

PURCHASE_AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT PurchaseAmount AS x FROM ({PURCHASES_CLEAN_SQL}) c WHERE PurchaseAmount IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
e AS (SELECT i, CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * w END AS edge
      FROM s, range(30) r(i) WHERE hi > lo),
b AS (SELECT (SELECT min(e.i) FROM e WHERE e.edge >= v.x) AS i FROM v)
SELECT CAST(trunc(e.edge) AS BIGINT) AS PurchaseAmount_Bin_Upper, count(*) AS "Count"
FROM b JOIN e ON b.i = e.i GROUP BY e.i, e.edge
"""

TOTAL_PURCHASES_BOX_STATS_SQL = f"""
WITH v AS (SELECT TotalPurchases AS x FROM ({PURCHASES_CLEAN_SQL}) c WHERE TotalPurchases IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT n, q1, median, q3, iqr,
       (SELECT min(x) FROM v WHERE x >= lo_f) AS whisker_low,
       (SELECT max(x) FROM v WHERE x <= hi_f) AS whisker_high,
       (SELECT count(*) FROM v WHERE x < lo_f OR x > hi_f) AS outliers
FROM f
"""

AMOUNT_SCORE_CORRELATION_SQL = f"""
WITH v AS (SELECT coalesce(PurchaseAmount, 0) AS x, coalesce(SpendingScore, 0) AS y
           FROM ({PURCHASES_CLEAN_SQL}) c)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM v
"""

AMOUNT_SCORE_POINTS_SQL = f"SELECT PurchaseAmount, SpendingScore FROM ({PURCHASES_CLEAN_SQL}) c"

YOUNG_HIGH_SPENDERS_SQL = (f"SELECT Age, SpendingScore FROM ({PURCHASES_CLEAN_SQL}) c "
                           "WHERE Age < 50 AND SpendingScore >= 100")

YOUNG_TOP_SPENDERS_SQL = (f"SELECT Age, SpendingScore FROM ({PURCHASES_CLEAN_SQL}) c "
                          "WHERE Age < 50 AND SpendingScore > 100")

PURCHASES_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CustomerID, Age NULLS FIRST, Gender NULLS FIRST,
         AnnualIncome NULLS FIRST, SpendingScore NULLS FIRST, PurchaseCategory NULLS FIRST,
         TotalPurchases NULLS FIRST, PurchaseAmount NULLS FIRST, Outcome NULLS FIRST) AS INTEGER) AS row_no, *
FROM purchases
ORDER BY row_no LIMIT 20
"""

PURCHASES_DESCRIBE_SQL = """
SELECT 'CustomerID' AS column_name, count(CustomerID) AS non_null, avg(CustomerID) AS mean, stddev_samp(CustomerID) AS stddev,
       CAST(min(CustomerID) AS DOUBLE) AS min_num, CAST(max(CustomerID) AS DOUBLE) AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM purchases
UNION ALL SELECT 'Age', count(Age), avg(Age), stddev_samp(Age), min(Age), max(Age), NULL, NULL FROM purchases
UNION ALL SELECT 'Gender', count(Gender), NULL, NULL, NULL, NULL, min(Gender), max(Gender) FROM purchases
UNION ALL SELECT 'AnnualIncome', count(AnnualIncome), avg(AnnualIncome), stddev_samp(AnnualIncome), min(AnnualIncome), max(AnnualIncome), NULL, NULL FROM purchases
UNION ALL SELECT 'SpendingScore', count(SpendingScore), avg(SpendingScore), stddev_samp(SpendingScore), min(SpendingScore), max(SpendingScore), NULL, NULL FROM purchases
UNION ALL SELECT 'PurchaseCategory', count(PurchaseCategory), NULL, NULL, NULL, NULL, min(PurchaseCategory), max(PurchaseCategory) FROM purchases
UNION ALL SELECT 'TotalPurchases', count(TotalPurchases), avg(TotalPurchases), stddev_samp(TotalPurchases), min(TotalPurchases), max(TotalPurchases), NULL, NULL FROM purchases
UNION ALL SELECT 'PurchaseAmount', count(PurchaseAmount), avg(PurchaseAmount), stddev_samp(PurchaseAmount), min(PurchaseAmount), max(PurchaseAmount), NULL, NULL FROM purchases
UNION ALL SELECT 'Outcome', count(Outcome), avg(Outcome), stddev_samp(Outcome), min(Outcome), max(Outcome), NULL, NULL FROM purchases
"""
