"""Sweeps and cuts against plain loops, with groups that span many slices."""

import datetime as dt
import random

import pytest

from sparkmill.operators.running import best_cut, overlaps
from sparkmill.plans import ci_trends, runners
from tests.oracle import assert_same, duck

START = dt.datetime(2024, 3, 1)


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_overlaps_match_a_count_of_every_second(spark):
    rng = random.Random(4)
    rows = []
    for key, n, span in (("busy", 400, 40_000), ("sparse", 6, 400_000), ("one", 1, 100), ("ties", 60, 30)):
        for _ in range(n):
            a = rng.randrange(span)
            rows.append((key, a, a + rng.choice([1, 5, 60, 4000, 20_000])))
    rows += [("touching", 0, 10), ("touching", 10, 20), ("touching", 30, 40)]
    got = overlaps(spark.createDataFrame([(k, _at(a), _at(b)) for k, a, b in rows], "key string, a timestamp, b timestamp"),
                   "key", "a", "b").collect()
    want = {}
    for key in {k for k, _, _ in rows}:
        mine = [(a, b) for k, a, b in rows if k == key]
        open_at = [0] * (max(b for _, b in mine) + 1)
        for a, b in mine:
            for t in range(a, b):
                open_at[t] += 1
        want[key] = (len(mine), max(open_at), _at(open_at.index(max(open_at))), float(sum(n > 0 for n in open_at)),
                     float(sum(b - a for a, b in mine)))
    assert {r.key: tuple(r)[1:] for r in got} == want


def test_overlaps_shuffle_intervals_once(spark):
    df = spark.createDataFrame([("k", _at(0), _at(9000))], "key string, a timestamp, b timestamp")
    got = overlaps(df, "key", "a", "b")
    assert got.count() == 1
    got.collect()
    final = got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "Final Plan" in final and final.count("Scan ExistingRDD") == 1


def test_overlaps_with_missing_values_and_repeats(spark):
    rows = [("k", 0, 10), ("k", 0, 10), ("k", 10, 20), ("k", 5000, None), ("k", None, 6000), (None, 0, 10), ("gone", None, None)]
    df = spark.createDataFrame([(k, *(None if t is None else _at(t) for t in times)) for k, *times in rows],
                               "key string, a timestamp, b timestamp")
    assert [tuple(r) for r in overlaps(df, "key", "a", "b").collect()] == [("k", 4, 2, _at(0), 1020.0, 30.0)]
    assert overlaps(df.limit(0), "key", "a", "b").collect() == []


def _cut_by_trying_all(values, least):
    def spread(part):
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part)

    whole = spread(values)
    shares = {k: round(1 - (spread(values[:k]) + spread(values[k:])) / whole, 9)
              for k in range(least, len(values) - least + 1)}
    return max(shares, key=lambda k: (shares[k], -k)), max(shares.values())


@pytest.mark.parametrize("added", [0, 1_000_000])
def test_best_cut_matches_trying_all_cuts(spark, added):
    rng = random.Random(9)
    series = {"step": [100 + rng.randrange(9) for _ in range(70)] + [60 + rng.randrange(9) for _ in range(40)],
              "short": [5, 6] * 10, "tie": [1] * 15 + [2] * 10 + [1] * 15, "long": [rng.randrange(-50, 900) for _ in range(500)],
              "equal": [7] * 50, "few": list(range(19))}
    rows = [(key, _at(k // 3 * 9000), k, float(v + added)) for key, values in series.items() for k, v in enumerate(values)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, at timestamp, id long, v double")
    got = {r.key: r for r in best_cut(df, "key", "at", "id", "v").collect()}
    assert set(got) == {"step", "short", "tie", "long"}
    for key, row in got.items():
        place, share = _cut_by_trying_all(series[key], 10)
        assert (row.n, row.n_before, row.changed_at) == (len(series[key]), place, _at(place // 3 * 9000))
        assert row.explained == pytest.approx(share, abs=1e-8)
        assert row.mean_before == pytest.approx(added + sum(series[key][:place]) / place)
        assert row.mean_after == pytest.approx(added + sum(series[key][place:]) / (len(series[key]) - place))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(runners.runner_demand(spark, tables), duck(tables), runners.RUNNER_DEMAND_SQL)
    got = sorted(tuple(r) for r in ci_trends.build_time_change_points(spark, tables).collect())
    want = sorted(duck(tables).execute(ci_trends.BUILD_TIME_CHANGE_POINTS_SQL).fetchall())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for mine, other in zip(got, want):
        assert mine[3] == other[3].replace(tzinfo=None)
        assert mine[4:] == pytest.approx(other[4:], rel=1e-9, abs=1e-9)
