"""Supervised learning on the cleaned purchase table.

All models share one reproducible 70/30 split keyed by CustomerID. Category
dictionaries and the label order are fitted on the training rows only, so test
rows never leak into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import ml
from sparkmill.plans.purchases import PURCHASES_CLEAN_SQL, clean_purchases, cleaned_purchases
from sparkmill.session import stored
from sparkmill.sources.tables import table_path

SEED = 42
CATEGORICAL = ["Gender", "PurchaseCategory"]
NUMERIC_FEATURES = ["Age", "AnnualIncome", "SpendingScore", "TotalPurchases", "PurchaseAmount"]
LABEL = "Outcome"


def purchases_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.hash_split(cleaned_purchases(spark, tables_dir), "CustomerID", SEED, 0.7)


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def purchase_category_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _train(purchases_split(spark, tables_dir))
    frames = [ml.frequency_index(train, c) for c in CATEGORICAL]
    return frames[0].unionByName(frames[1])


def outcome_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.label_index(_train(purchases_split(spark, tables_dir)), LABEL)


def feature_vectors(split: DataFrame, numbers: list[str] = NUMERIC_FEATURES, texts: list[str] = CATEGORICAL) -> DataFrame:
    """Number features, then the indexes of text features, as array<double>; rows that lack a number are left out.

    ``split`` is read once for each text column and once more, so it should be stored.
    """
    train = _train(split)
    rows = split.dropna(subset=numbers) if numbers else split
    for c in texts:
        # Stored, a dictionary has a known size: Spark broadcasts a small one
        # instead of shuffling all rows on a few category values.
        rows = ml.apply_index(rows, stored(ml.frequency_index(train, c), "category_index"), c, f"{c}_indexed")
    feats = F.array(*[F.col(c).cast("double") for c in numbers],
                    *[F.col(f"{c}_indexed").cast("double") for c in texts])
    return rows.select("CustomerID", "split", feats.alias("features"), LABEL)


def purchase_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(stored(purchases_split(spark, tables_dir), "purchases_split"))


def _classify(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    # The raw table is cleaned once; fitting scans its input many times, so the vectors are stored too.
    split = stored(purchases_split(spark, tables_dir), "purchases_split")
    vectors = stored(feature_vectors(split), "feature_vectors")
    labels = ml.label_index(_train(split), LABEL)
    train = vectors.where(F.col("split") == "train")
    test = vectors.where(F.col("split") == "test")
    return ml.fit_classifier(train, test, labels, LABEL, estimator, positive=1)


def outcome_tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classify(spark, tables_dir, ml.decision_tree(max_depth=5, max_bins=32, seed=SEED))


def outcome_tree_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.classification_summary(outcome_tree_predictions(spark, tables_dir), LABEL)


def outcome_logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classify(spark, tables_dir, ml.logistic_regression(max_iter=10, reg=0.01))


def outcome_logistic_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = stored(outcome_logistic_predictions(spark, tables_dir), "predictions")
    summary = ml.classification_summary(pred, LABEL)
    auc = ml.roc_auc(pred, LABEL, "probability", positive=1)
    return summary.withColumn("roc_auc", F.lit(auc).cast("double"))


def outcome_column_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the classifier's held-out ROC area drops without each column.

    Features are all columns of the table as stored, except the customer number
    and the label; a column added to the export takes part by itself.
    """
    raw = spark.read.parquet(table_path(tables_dir, "purchases"))
    numbers, texts = ml.feature_columns(raw, ["CustomerID", LABEL])
    split = stored(ml.hash_split(clean_purchases(raw), "CustomerID", SEED, 0.7), "purchases_split")
    vectors = stored(feature_vectors(split, numbers, texts), "feature_vectors")
    labels = stored(ml.label_index(_train(split), LABEL), "labels")
    rows = ml.column_importance(_train(vectors), vectors.where(F.col("split") == "test"), numbers + texts, labels, LABEL,
                                ml.logistic_regression(max_iter=10, reg=0.01))
    return spark.createDataFrame(
        [(name, full, without, None if full is None or without is None else full - without) for name, full, without in rows],
        "column_name string, full_auc double, auc_without double, auc_drop double")


def amount_income_line(split: DataFrame) -> DataFrame:
    return ml.least_squares_line(_train(split), "AnnualIncome", "PurchaseAmount")


def amount_income_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    line = amount_income_line(purchases_split(spark, tables_dir))
    terms = F.array(F.struct(F.lit("AnnualIncome").alias("term"), F.col("slope").alias("value")),
                    F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")))
    return line.select(F.inline(terms))


def amount_income_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = purchases_split(spark, tables_dir)
    line = amount_income_line(split)
    test = split.where(F.col("split") == "test")
    return (test.crossJoin(F.broadcast(line))
            .select("AnnualIncome", "PurchaseAmount",
                    (F.col("intercept") + F.col("slope") * F.col("AnnualIncome")).alias("prediction")))


def amount_income_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.regression_metrics(amount_income_predictions(spark, tables_dir), "PurchaseAmount",
                                 "prediction")


# --- reference SQL (DuckDB) -------------------------------------------------

PURCHASES_SPLIT_SQL = f"""
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 8)) AS UBIGINT)
                    / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ({PURCHASES_CLEAN_SQL}) c
"""

PURCHASE_CATEGORY_INDEXES_SQL = f"""
WITH t AS (SELECT * FROM ({PURCHASES_SPLIT_SQL}) s WHERE split = 'train'),
v AS (SELECT 'Gender' AS column_name, Gender AS value FROM t
      UNION ALL SELECT 'PurchaseCategory', PurchaseCategory FROM t),
f AS (SELECT column_name, value, count(*) AS frequency FROM v GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS label_index,
       frequency
FROM f WHERE value IS NOT NULL
UNION ALL
SELECT c.column_name, NULL, CAST((SELECT count(*) FROM f WHERE f.column_name = c.column_name AND value IS NOT NULL) AS INTEGER),
       coalesce((SELECT frequency FROM f WHERE f.column_name = c.column_name AND value IS NULL), 0)
FROM (VALUES ('Gender'), ('PurchaseCategory')) c(column_name)
"""

OUTCOME_LABEL_INDEX_SQL = f"""
WITH f AS (SELECT Outcome, count(*) AS frequency FROM ({PURCHASES_SPLIT_SQL}) s
           WHERE split = 'train' AND Outcome IS NOT NULL GROUP BY Outcome)
SELECT Outcome, CAST(row_number() OVER (ORDER BY frequency DESC, CAST(Outcome AS VARCHAR)) - 1 AS INTEGER) AS indexedLabel,
       frequency
FROM f
"""

PURCHASE_FEATURE_VECTORS_SQL = f"""
WITH s AS ({PURCHASES_SPLIT_SQL}),
idx AS ({PURCHASE_CATEGORY_INDEXES_SQL})
SELECT CustomerID, split,
       [CAST(Age AS DOUBLE), AnnualIncome, SpendingScore, TotalPurchases, PurchaseAmount,
        coalesce(g.label_index, (SELECT label_index FROM idx WHERE column_name = 'Gender' AND value IS NULL)),
        coalesce(p.label_index, (SELECT label_index FROM idx WHERE column_name = 'PurchaseCategory' AND value IS NULL))
       ]::DOUBLE[] AS features,
       Outcome
FROM s
LEFT JOIN idx g ON g.column_name = 'Gender' AND g.value = s.Gender
LEFT JOIN idx p ON p.column_name = 'PurchaseCategory' AND p.value = s.PurchaseCategory
WHERE Age IS NOT NULL AND AnnualIncome IS NOT NULL AND SpendingScore IS NOT NULL
  AND TotalPurchases IS NOT NULL AND PurchaseAmount IS NOT NULL
"""

AMOUNT_INCOME_COEFFICIENTS_SQL = f"""
WITH t AS (SELECT * FROM ({PURCHASES_SPLIT_SQL}) s WHERE split = 'train'),
l AS (SELECT covar_samp(AnnualIncome, PurchaseAmount) / var_samp(AnnualIncome) AS slope,
             avg(PurchaseAmount) - covar_samp(AnnualIncome, PurchaseAmount) / var_samp(AnnualIncome) * avg(AnnualIncome) AS intercept
      FROM t HAVING var_samp(AnnualIncome) > 0)
SELECT 'AnnualIncome' AS term, slope AS value FROM l
UNION ALL SELECT 'intercept', intercept FROM l
"""

AMOUNT_INCOME_PREDICTIONS_SQL = f"""
WITH t AS (SELECT * FROM ({PURCHASES_SPLIT_SQL}) s WHERE split = 'train'),
l AS (SELECT covar_samp(AnnualIncome, PurchaseAmount) / var_samp(AnnualIncome) AS slope,
             avg(PurchaseAmount) - covar_samp(AnnualIncome, PurchaseAmount) / var_samp(AnnualIncome) * avg(AnnualIncome) AS intercept
      FROM t HAVING var_samp(AnnualIncome) > 0)
SELECT AnnualIncome, PurchaseAmount, intercept + slope * AnnualIncome AS prediction
FROM ({PURCHASES_SPLIT_SQL}) s, l WHERE split = 'test'
"""

AMOUNT_INCOME_METRICS_SQL = f"""
WITH p AS ({AMOUNT_INCOME_PREDICTIONS_SQL})
SELECT count(*) AS n, avg((PurchaseAmount - prediction) ^ 2) AS mse, sqrt(avg((PurchaseAmount - prediction) ^ 2)) AS rmse,
       CASE WHEN count(*) > 0 AND var_pop(PurchaseAmount) > 0
            THEN 1 - avg((PurchaseAmount - prediction) ^ 2) / var_pop(PurchaseAmount) END AS r2
FROM p
"""
