"""Plan shape: large-table jobs never funnel rows into one task or through Python."""

import pytest

from sparkmill.plans import ci_runs as R
from sparkmill.plans import walks as W
from sparkmill.plans import workflow_audit as A

LARGE_TABLE_JOBS = [R.runs_current_state, R.repo_duration_stats, R.run_duration_quantiles,
                    R.job_duration_stats, R.workflow_conclusion_counts, R.run_job_timings,
                    R.post_change_runs, R.post_change_cart_runs, W.walk_balances]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", LARGE_TABLE_JOBS, ids=[f.__name__ for f in LARGE_TABLE_JOBS])
def test_no_single_partition_or_python(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "MapInArrow" not in plan


def test_audit_rules_need_no_key_shuffle(spark, sf01):
    plan = _plan(A.workflow_audit(spark, sf01))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    # Rows may be dealt round-robin to parallelise parsing; never hashed by a key.
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    assert plan.count("MapInArrow") == 1


def test_runs_are_not_shuffled_by_workflow_to_meet_the_watchlist(spark, sf01):
    plan = _plan(R.baseline_runs(spark, sf01))
    assert "BroadcastHashJoin [workflow_id" in plan
    assert "hashpartitioning(workflow_id" not in plan


def test_file_texts_stay_out_of_the_shuffle(spark, sf01):
    from sparkmill.plans import ci_repos
    plan = spark._jvm.PythonSQLUtils.explainString(
        ci_repos.repo_feature_flags(spark, sf01)._jdf.queryExecution(), "formatted")
    exchange = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert exchange and not any("content" in part for part in exchange)


def test_a_total_reads_its_input_once(spark, sf01):
    plan = _plan(R.baseline_run_counts(spark, sf01))
    assert plan.count("runs.parquet") == 1
