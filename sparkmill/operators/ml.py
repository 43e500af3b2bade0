"""Learning operators: a reproducible split, frequency indexes, feature vectors,
MLlib classifiers and held-out metrics.

Indexing and assembly are plain DataFrame joins and array expressions, so the
dictionaries (one row per category value) and the features stay inspectable
tables. Fitting uses MLlib, which distributes the work over the training rows.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.operators.windows import rank_in_large_groups


def hash_split(df: DataFrame, key: str, seed: int = 42, train_fraction: float = 0.7,
               out: str = "split") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key.

    A row trains when the first 8 hex digits of md5('<seed>:<key>'), read as an
    unsigned 32-bit number over 2^32, are below ``train_fraction``. Unlike
    ``randomSplit`` the outcome depends on neither row order nor partitioning,
    and rows sharing a key share a split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))
    return df.withColumn(out, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` by descending frequency.

    Ties go to the smaller value (code-point order); the same order as
    StringIndexer's frequencyDesc. One extra row with value
    NULL takes the next number; it stands for NULL and for unseen values, and its
    frequency is the number of NULLs. Columns: column_name, value, label_index,
    frequency.
    """
    counts = (df.groupBy(F.col(col).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("frequency")))
    known = counts.where(F.col("value").isNotNull()).withColumn("column_name", F.lit(col))
    # Two-level rank: a column may have very many distinct values, so they are
    # numbered within (frequency, two-character prefix) slices plus offsets.
    slice_key = F.struct((-F.col("frequency")).alias("neg_frequency"),
                         F.substring("value", 1, 2).alias("prefix"))
    indexed = (rank_in_large_groups(known, "column_name", slice_key, False, [F.col("value").asc()], "rank")
               .withColumn("label_index", (F.col("rank") - 1).cast("int")))
    extra = (df.agg(F.count_if(F.col(col).isNull()).alias("frequency"),
                    F.count_distinct(F.col(col)).cast("int").alias("label_index"))
             .select(F.lit(None).cast("string").alias("value"), "label_index", "frequency"))
    return (indexed.select("value", "label_index", "frequency").unionByName(extra)
            .select(F.lit(col).alias("column_name"), "value", "label_index", "frequency"))


def apply_index(df: DataFrame, index: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the label_index of each row's value, or the extra index if NULL or unseen."""
    known = index.where(F.col("value").isNotNull()).select(
        F.col("value").alias(f"__v_{out}"), F.col("label_index").alias(f"__i_{out}"))
    extra = index.where(F.col("value").isNull()).select(F.col("label_index").alias(f"__x_{out}"))
    joined = (df.join(known, F.col(col).cast("string") == F.col(f"__v_{out}"), "left")
              .crossJoin(F.broadcast(extra)))
    return (joined.withColumn(out, F.coalesce(F.col(f"__i_{out}"), F.col(f"__x_{out}")))
            .drop(f"__v_{out}", f"__i_{out}", f"__x_{out}"))


def label_index(df: DataFrame, label: str) -> DataFrame:
    """Number label values by descending frequency, ties by their decimal text."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("frequency")).where(F.col(label).isNotNull())
    order = Window.partitionBy(F.lit(1)).orderBy(F.col("frequency").desc(),
                                                 F.col(label).cast("string").asc())
    return counts.select(label, (F.row_number().over(order) - 1).cast("int").alias("indexedLabel"),
                         "frequency")


def fit_classifier(train: DataFrame, test: DataFrame, labels: DataFrame, label: str,
                   estimator, positive=1, id_col: str = "CustomerID") -> DataFrame:
    """Fit ``estimator`` on indexed labels and score the test rows.

    ``train`` and ``test`` carry ``features`` as array<double>. The result has the
    id, the true label, ``prediction`` in the original label values and
    ``probability``, the estimated chance that the label equals ``positive``.
    """
    # One entry per class: the label order travels as small literal maps.
    classes = {r["indexedLabel"]: r[label] for r in labels.select(label, "indexedLabel").collect()}
    forward = F.create_map(*[x for idx, value in sorted(classes.items())
                             for x in (F.lit(value), F.lit(float(idx)))])
    back = F.create_map(*[x for idx, value in sorted(classes.items())
                          for x in (F.lit(float(idx)), F.lit(value))])
    fit_rows = (train.select(array_to_vector("features").alias("features"),
                             F.element_at(forward, F.col(label)).alias("indexedLabel"))
                .where(F.col("indexedLabel").isNotNull()))
    model = estimator.setFeaturesCol("features").setLabelCol("indexedLabel").fit(fit_rows)
    scored = model.transform(test.withColumn("features", array_to_vector("features")))
    pos = [idx for idx, value in classes.items() if value == positive]
    prob = (F.element_at(vector_to_array("probability"), F.lit(pos[0] + 1)) if pos
            else F.lit(0.0))
    return scored.select(F.col(id_col), F.col(label),
                         F.element_at(back, F.col("prediction")).cast("int").alias("prediction"),
                         prob.alias("probability"))


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    """Gini classification tree (category indexes enter as plain numbers)."""
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)


def logistic_regression(max_iter: int = 10, reg: float = 0.01) -> LogisticRegression:
    """L2-penalised logistic regression with intercept and standardised features."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0,
                              standardization=True, fitIntercept=True, threshold=0.5)


def classification_summary(pred: DataFrame, label: str = "Outcome") -> DataFrame:
    """Rows scored, the majority-class share and the share predicted correctly."""
    per_class = pred.groupBy(label).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("prediction") == F.col(label)).alias("ok"))
    return per_class.agg(F.sum("c").cast("long").alias("test_rows"),
                         (F.max("c") / F.sum("c")).alias("majority_rate"),
                         (F.sum("ok") / F.sum("c")).alias("accuracy"))


def roc_auc(pred: DataFrame, label: str = "Outcome", score: str = "probability",
            positive=1) -> float | None:
    """Exact area under the ROC curve; ties in score count one half.

    MLlib's binary metrics with ``numBins=0`` sort the distinct scores across
    the cluster and combine per-partition cumulative counts, so no single task
    holds all scores. None when a class is absent.
    """
    rows = pred.select(F.col(score).cast("double").alias("score"),
                       F.when(F.col(label) == F.lit(positive), 1.0).otherwise(0.0).alias("label"))
    counts = rows.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if counts is None or not counts["p"] or counts["p"] == counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(rows))


def least_squares_line(train: DataFrame, x: str, y: str) -> DataFrame:
    """One row (slope, intercept) of the least-squares line of y on x; no row if x is constant."""
    agg = train.agg(F.covar_samp(F.col(x), F.col(y)).alias("cov"), F.var_samp(F.col(x)).alias("var"),
                    F.avg(F.col(x)).alias("mx"), F.avg(F.col(y)).alias("my"))
    return (agg.where(F.col("var") > 0)
            .select((F.col("cov") / F.col("var")).alias("slope"))
            .crossJoin(agg.select("mx", "my"))
            .select("slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept")))


def regression_metrics(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, MSE, RMSE and R squared of predictions, in one pass."""
    err = F.col(actual) - F.col(predicted)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                   F.var_pop(F.col(actual)).alias("vp"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"),
                      F.when((F.col("n") > 0) & (F.col("vp") > 0),
                             F.lit(1.0) - F.col("mse") / F.col("vp")).alias("r2"))


def feature_columns(df: DataFrame, exclude: list[str]) -> tuple[list[str], list[str]]:
    """(number columns, text columns) of ``df`` in table order, without those in ``exclude``.

    Truth values count as numbers. Columns of other kinds, such as times and
    nested data, can't serve as features and raise an error: exclude them or
    turn them into numbers first.
    """
    numbers, texts = [], []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            numbers.append(field.name)
        elif isinstance(field.dataType, T.StringType):
            texts.append(field.name)
        else:
            raise ValueError(f"column {field.name!r} is {field.dataType.simpleString()}, neither number nor text")
    return numbers, texts


def column_importance(train: DataFrame, test: DataFrame, names: list[str], labels: DataFrame, label: str, estimator,
                      positive=1, id_col: str = "CustomerID") -> list[tuple[str, float | None, float | None]]:
    """(name, area with all features, area without this one) for each entry of ``features``.

    The model is fitted once with all features and once without each, always on
    the same rows, which should be stored: every fit reads them again. Areas are
    exact ROC areas over the test rows, None if these lack a class.
    """
    def area(left_out: int = -1) -> float | None:
        kept = F.filter("features", lambda _, i: i != left_out)
        scored = fit_classifier(train.withColumn("features", kept), test.withColumn("features", kept), labels, label,
                                estimator, positive, id_col)
        return roc_auc(scored, label, "probability", positive)

    full = area()
    return [(name, full, area(i)) for i, name in enumerate(names)]
