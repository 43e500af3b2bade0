"""Learning jobs: reference SQL parity, split laws, index order, metrics and model quality."""

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import ml
from sparkmill.plans import models as M
from tests.oracle import assert_same, duck

PAIRS = [
    (M.purchases_split, M.PURCHASES_SPLIT_SQL),
    (M.purchase_category_indexes, M.PURCHASE_CATEGORY_INDEXES_SQL),
    (M.outcome_label_index, M.OUTCOME_LABEL_INDEX_SQL),
    (M.purchase_feature_vectors, M.PURCHASE_FEATURE_VECTORS_SQL),
    (M.amount_income_coefficients, M.AMOUNT_INCOME_COEFFICIENTS_SQL),
    (M.amount_income_predictions, M.AMOUNT_INCOME_PREDICTIONS_SQL),
    (M.amount_income_metrics, M.AMOUNT_INCOME_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(fn(spark, tables), duck(tables), sql)


def test_split_ignores_partitioning_and_keeps_keys_together(spark):
    df = spark.range(0, 2000).select((F.col("id") % 700).alias("CustomerID"))
    a = ml.hash_split(df, "CustomerID").groupBy("CustomerID").agg(F.collect_set("split").alias("s"))
    assert a.where(F.size("s") > 1).count() == 0
    b = ml.hash_split(df.repartition(7), "CustomerID").distinct()
    c = ml.hash_split(df.coalesce(1), "CustomerID").distinct()
    assert sorted(b.collect()) == sorted(c.collect())
    share = ml.hash_split(spark.range(0, 20000).withColumnRenamed("id", "k"), "k") \
        .agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.68 < share < 0.72


def test_frequency_index_order_and_extra_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "g string")
    rows = {r.value: (r.label_index, r.frequency) for r in ml.frequency_index(df, "g").collect()}
    assert rows == {"c": (0, 2), "a": (1, 1), "b": (2, 1), None: (3, 1)}
    scored = ml.apply_index(spark.createDataFrame([("a",), ("zzz",), (None,)], "g string"),
                            ml.frequency_index(df, "g"), "g", "gi")
    assert sorted((r.g or "", r.gi) for r in scored.collect()) == [("", 3), ("a", 1), ("zzz", 3)]


def test_label_index_puts_majority_first(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "Outcome int")
    got = {r.Outcome: r.indexedLabel for r in ml.label_index(df, "Outcome").collect()}
    assert got == {1: 0, 0: 1}


def test_least_squares_on_a_known_line(spark):
    df = spark.createDataFrame([(x, 3.0 + 2.0 * x) for x in range(10)], "x int, y double")
    row = ml.least_squares_line(df, "x", "y").first()
    assert row.slope == pytest.approx(2.0) and row.intercept == pytest.approx(3.0)
    flat = spark.createDataFrame([(1, 1.0), (1, 2.0)], "x int, y double")
    assert ml.least_squares_line(flat, "x", "y").count() == 0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "y double, p double")
    row = ml.regression_metrics(df, "y", "p").first()
    assert row.n == 3 and row.mse == pytest.approx(1 / 6) and row.rmse == pytest.approx((1 / 6) ** 0.5)
    assert row.r2 == pytest.approx(1 - (0.5 / 2.0))


def test_roc_auc_matches_pair_counting(spark):
    # Scores with ties across classes; ties count one half.
    rows = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.4), (1, 0.95)]
    df = spark.createDataFrame(rows, "Outcome int, probability double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    assert ml.roc_auc(df) == pytest.approx(want)
    assert ml.roc_auc(df.where("Outcome = 1")) is None


@pytest.fixture(scope="module")
def sf1(data_root):
    return f"{data_root}/sf0.1"


def test_tree_beats_majority(spark, sf1):
    row = M.outcome_tree_accuracy(spark, sf1).first()
    assert row.test_rows >= 1000 and row.accuracy > row.majority_rate


def test_logistic_beats_majority_and_chance(spark, sf1):
    row = M.outcome_logistic_metrics(spark, sf1).first()
    assert row.test_rows >= 1000 and row.accuracy > row.majority_rate and row.roc_auc > 0.5


def test_predictions_are_consistent(spark, sf01):
    pred = M.outcome_tree_predictions(spark, sf01)
    bad = pred.where(((F.col("probability") > 0.5) & (F.col("prediction") != 1))
                     | ((F.col("probability") < 0.5) & (F.col("prediction") != 0))
                     | (F.col("probability") < 0) | (F.col("probability") > 1))
    assert bad.count() == 0
    test_rows = M.purchase_feature_vectors(spark, sf01).where("split = 'test'").count()
    assert pred.count() == test_rows


def test_single_class_training_still_scores_every_test_row(spark):
    train = spark.createDataFrame([(i, "train", [float(i), 1.0], 0) for i in range(20)],
                                  "CustomerID long, split string, features array<double>, Outcome int")
    test = spark.createDataFrame([(100 + i, "test", [float(i), 1.0], i % 2) for i in range(5)],
                                 "CustomerID long, split string, features array<double>, Outcome int")
    labels = ml.label_index(train, "Outcome")
    pred = ml.fit_classifier(train, test, labels, "Outcome", ml.decision_tree(), positive=1).collect()
    assert len(pred) == 5 and all(r.prediction == 0 and r.probability == 0.0 for r in pred)


def test_category_values_never_shuffle_the_purchases(spark, sf01):
    from sparkmill.plans.models import purchase_feature_vectors
    plan = purchase_feature_vectors(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(Gender" not in plan
    assert "hashpartitioning(cast(Gender" not in plan


def test_a_further_column_takes_part_by_itself(spark, sf01, tmp_path):
    raw = spark.read.parquet(f"{sf01}/purchases.parquet")
    # A made-up column that nearly tells the outcome, and one of text that says nothing.
    told = F.col("Outcome") * 10 + F.pmod(F.xxhash64("CustomerID"), F.lit(12))
    raw.withColumn("Hint", told).withColumn("Shop", F.lit("main")).write.parquet(f"{tmp_path}/purchases.parquet")
    rows = {r.column_name: r for r in M.outcome_column_importance(spark, str(tmp_path)).collect()}
    assert set(rows) == {"Age", "Gender", "AnnualIncome", "SpendingScore", "PurchaseCategory", "TotalPurchases",
                         "PurchaseAmount", "Hint", "Shop"}
    assert rows["Hint"].full_auc > 0.9 and rows["Hint"].auc_drop > 0.1
    assert rows["Shop"].auc_drop == pytest.approx(0, abs=1e-6)
    assert len({r.full_auc for r in rows.values()}) == 1


def test_features_of_other_kinds_are_named(spark):
    df = spark.range(1).select("id", F.lit("x").alias("t"), F.lit(True).alias("b"), F.current_date().alias("d"))
    assert ml.feature_columns(df, ["d"]) == (["id", "b"], ["t"])
    with pytest.raises(ValueError, match="'d' is date"):
        ml.feature_columns(df, [])


def test_purchases_are_cleaned_once(spark, sf01, tmp_path):
    import shutil

    from sparkmill.jobs import run_job
    tables = str(tmp_path / "tables")
    shutil.copytree(sf01, tables)
    (tmp_path / "tables").chmod(0o755)  # the copy of a read-only folder is read-only too
    want = sorted(map(tuple, M.purchase_feature_vectors(spark, tables).select("CustomerID", "features").collect()))
    run_job(spark, "purchases_clean", tables, tables)
    shutil.rmtree(f"{tables}/purchases.parquet", ignore_errors=True)
    (tmp_path / "tables" / "purchases.parquet").unlink(missing_ok=True)
    # The raw table is gone: all that follows starts from the stored clean one.
    assert sorted(map(tuple, M.purchase_feature_vectors(spark, tables).select("CustomerID", "features").collect())) == want
    assert M.outcome_tree_accuracy(spark, tables).first().test_rows > 0
