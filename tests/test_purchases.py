"""Purchase cleaning and profiling: reference SQL parity and small edge cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmill.operators.clean import drop_sentinel_rows, impute_sentinel_median
from sparkmill.operators.profile import (box_stats, histogram_dense, histogram_upper_edges,
                                         pearson_corr)
from sparkmill.operators.quantiles import lower_rank, order_statistic, upper_median_rank
from sparkmill.plans import purchases as P
from tests.oracle import assert_same, duck

PAIRS = [
    (P.purchases_imputed, P.PURCHASES_IMPUTED_SQL),
    (P.purchases_clean, P.PURCHASES_CLEAN_SQL),
    (P.purchases_column_medians, P.PURCHASES_COLUMN_MEDIANS_SQL),
    (P.purchases_rows_removed, P.PURCHASES_ROWS_REMOVED_SQL),
    (P.purchase_amount_summary, P.PURCHASE_AMOUNT_SUMMARY_SQL),
    (P.purchase_amount_histogram, P.PURCHASE_AMOUNT_HISTOGRAM_SQL),
    (P.total_purchases_box_stats, P.TOTAL_PURCHASES_BOX_STATS_SQL),
    (P.amount_score_correlation, P.AMOUNT_SCORE_CORRELATION_SQL),
    (P.amount_score_points, P.AMOUNT_SCORE_POINTS_SQL),
    (P.young_high_spenders, P.YOUNG_HIGH_SPENDERS_SQL),
    (P.young_top_spenders, P.YOUNG_TOP_SPENDERS_SQL),
    (P.purchases_head, P.PURCHASES_HEAD_SQL),
    (P.purchases_describe, P.PURCHASES_DESCRIBE_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(fn(spark, tables), duck(tables), sql)


def test_summary_on_smallest_tables(spark, sf001):
    row = P.purchase_amount_summary(spark, sf001).first()
    assert row["Min"] <= row["Median"] <= row["Max"]
    assert row["StdDev"] == pytest.approx(math.sqrt(row["Variance"]))


def _values(spark, xs, dtype="int"):
    return spark.createDataFrame([(x,) for x in xs], f"v {dtype}")


def test_three_medians_of_one_to_four(spark):
    df = _values(spark, [1, 2, 3, 4])
    assert order_statistic(df, "v", 0.5, lower_rank(0.5)) == 2
    assert order_statistic(df, "v", 0.5, upper_median_rank) == 3
    assert box_stats(df, "v").first()["median"] == 2.5


def test_median_of_empty_column_is_none(spark):
    assert order_statistic(_values(spark, [None, None]), "v", 0.5) is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=400))
def test_order_statistic_equals_sorting(spark, xs):
    df = _values(spark, xs)
    ordered = sorted(xs)
    n = len(xs)
    # A small sketch accuracy forces a real bracket around the rank.
    assert order_statistic(df, "v", 0.5, lower_rank(0.5), accuracy=20) == ordered[math.ceil(n / 2) - 1]
    assert order_statistic(df, "v", 0.5, upper_median_rank, accuracy=20) == ordered[n // 2]


def test_impute_keeps_mostly_zero_column(spark):
    df = _values(spark, [0, 0, 0, 5, 9])
    got = sorted(r.v for r in impute_sentinel_median(df, ["v"]).collect())
    assert got == [0, 0, 0, 5, 9]


def test_impute_replaces_zero_and_keeps_null(spark):
    df = _values(spark, [0, 4, 6, 8, None])
    got = [r.v for r in impute_sentinel_median(df, ["v"]).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [4, 4, 6, 8, None]


def test_drop_rows_with_zero_or_null_only(spark):
    df = _values(spark, [0, None, -1])
    assert [r.v for r in drop_sentinel_rows(df, ["v"]).collect()] == [-1]


def test_right_closed_histogram_edges(spark):
    rows = histogram_upper_edges(_values(spark, [0.0, 2.0, 10.0], "double"), "v", 5, "edge").collect()
    assert [(r.edge, r.Count) for r in rows] == [(2, 2), (10, 1)]


@pytest.mark.parametrize("xs", [[], [7.0, 7.0, 7.0]])
def test_right_closed_histogram_needs_a_spread(spark, xs):
    assert histogram_upper_edges(_values(spark, xs, "double"), "v", 30, "edge").count() == 0


def test_dense_histogram_keeps_empty_bins(spark):
    rows = histogram_dense(_values(spark, [0, 2, 10]), "v", 5).collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 0, 1]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_dense_histogram_of_constant_column(spark):
    rows = histogram_dense(_values(spark, [3, 3]), "v", 20).collect()
    assert len(rows) == 20 and rows[10]["count"] == 2 and rows[0].lower == 2.5


def test_correlation_null_policies(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (4, None)], "x int, y int")
    assert pearson_corr(df, "x", "y", "zero").first().correlation == pytest.approx(-0.2)
    assert pearson_corr(df, "x", "y", "skip").first().correlation == pytest.approx(1.0)


def test_correlation_undefined_for_constant_column(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "x int, y int")
    assert pearson_corr(df, "x", "y").first().correlation is None


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return positions and min(abs(r - p * n) for r in positions) <= tolerance * n + 1


def test_sketch_medians_within_rank_error(spark, sf01):
    raw = P.purchases(spark, sf01)
    got = {r.column_name: r.median for r in P.purchases_sketch_medians(spark, sf01).collect()}
    for col in P.IMPUTED_COLUMNS:
        values = sorted(r[0] for r in raw.select(col).where(F.col(col).isNotNull()).collect())
        assert _rank_ok(values, got[col], 0.5, 0.0001)


def test_quartiles_within_one_percent(spark, sf01):
    q = P.total_purchases_quartiles(spark, sf01).first()
    values = sorted(r[0] for r in P.purchases_clean(spark, sf01).select("TotalPurchases")
                    .where(F.col("TotalPurchases").isNotNull()).collect())
    assert q.Q1 <= q.Q2 <= q.Q3
    for p, v in [(0.25, q.Q1), (0.5, q.Q2), (0.75, q.Q3)]:
        assert _rank_ok(values, v, p, 0.01)


def test_schema_overview(spark, sf01):
    rows = P.purchases_schema_overview(spark, sf01).collect()
    assert [r.column_name for r in rows][:2] == ["CustomerID", "Age"]
    assert {r.data_type for r in rows} == {"bigint", "int", "string", "double"}
    assert all(r.column_count == 9 and r.nullable for r in rows)


def test_order_statistic_narrows_a_wide_band(spark, monkeypatch):
    from sparkmill.operators import quantiles
    monkeypatch.setattr(quantiles, "MAX_BAND_ROWS", 50)
    xs = [(i * 7919) % 5000 for i in range(5000)] + [1234] * 800
    df = _values(spark, xs)
    ordered = sorted(xs)
    assert quantiles.order_statistic(df, "v", 0.5, lower_rank(0.5), accuracy=30) == ordered[math.ceil(len(xs) / 2) - 1]
    assert quantiles.order_statistic(df, "v", 0.5, upper_median_rank, accuracy=30) == ordered[len(xs) // 2]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                min_size=0, max_size=300))
def test_histogram_counts_sum_to_values(spark, xs):
    df = _values(spark, xs, "double")
    values = [x for x in xs if x is not None]
    upper = sum(r.Count for r in histogram_upper_edges(df, "v", 30, "edge").collect())
    assert upper == (len(values) if values and max(values) > min(values) else 0)
    dense = sum(r["count"] for r in histogram_dense(df, "v", 20).collect())
    assert dense == len(values)


def test_exact_results_ignore_partitioning(spark, sf01):
    raw = P.purchases(spark, sf01)
    cols = ["PurchaseAmount", "TotalPurchases"]
    base = {c: order_statistic(raw, c, 0.5) for c in cols}
    for parts in (1, 7):
        shuffled = raw.repartition(parts)
        assert {c: order_statistic(shuffled, c, 0.5) for c in cols} == base
        assert box_stats(shuffled, "TotalPurchases").first() == box_stats(raw, "TotalPurchases").first()
