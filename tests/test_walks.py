"""Walk balances: reference SQL parity and the floored running sum against a sequential fold."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmill.operators.windows import floored_running_sum
from sparkmill.plans import walks as W
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [(W.walk_balances, W.WALK_BALANCES_SQL),
                                    (W.walk_final_histogram, W.WALK_FINAL_HISTOGRAM_SQL)],
                         ids=["walk_balances", "walk_final_histogram"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, fn, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(fn(spark, tables), duck(tables), sql)


def fold(deltas):
    out, b = [], 0
    for d in deltas:
        b = max(0, b + d)
        out.append(b)
    return out


def test_known_walk(spark):
    df = spark.createDataFrame([(1, i, d) for i, d in enumerate([-1, 1, -1, -1, 4])],
                               "k long, seq long, delta int")
    got = [r.balance for r in floored_running_sum(df, ["k"], "seq", "delta").orderBy("seq").collect()]
    assert got == [0, 1, 0, 0, 4]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-3, max_value=6), min_size=1, max_size=40),
                min_size=1, max_size=5))
def test_floored_sum_equals_fold(spark, walks):
    rows = [(k, i, d) for k, ds in enumerate(walks) for i, d in enumerate(ds)]
    df = spark.createDataFrame(rows, "k long, seq long, delta int").repartition(3)
    got = {}
    for r in floored_running_sum(df, ["k"], "seq", "delta").collect():
        got.setdefault(r.k, {})[r.seq] = r.balance
    for k, ds in enumerate(walks):
        assert [got[k][i] for i in range(len(ds))] == fold(ds)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-4, max_value=3), min_size=1, max_size=120),
       st.integers(min_value=1, max_value=9))
def test_chunked_scan_equals_fold(spark, deltas, width):
    # Tiny chunks force one key across many chunks, as a very long walk would be.
    df = spark.createDataFrame([(7, i * 3, d) for i, d in enumerate(deltas)], "k long, seq long, delta int")
    got = [r.balance for r in floored_running_sum(df, ["k"], "seq", "delta", chunk=width)
           .orderBy("seq").collect()]
    assert got == fold(deltas)


def test_moves_out_of_order_and_repeated(spark):
    # Made-up moves: arrival order shuffled, one row repeated, one face missing.
    moves = spark.createDataFrame(
        [(1, 30, 6, 4), (1, 10, 1, None), (1, 20, 3, None), (1, 20, 3, None), (1, 40, None, None)],
        "walk_id long, seq long, face int, bonus int")
    got = [(r.seq, r.delta, r.balance) for r in W.walk_balances_frame(moves).orderBy("seq").collect()]
    assert got == [(10, -1, 0), (20, 1, 1), (30, 4, 5), (40, 0, 5)]
