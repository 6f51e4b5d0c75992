"""Physical-plan checks: pruned scans, pushed filters, partial limits, no Python in hot paths."""

from __future__ import annotations

import re

import pytest

from revmine.plans import itemsets, reviews


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_count_reads_one_column(spark, sf0001):
    plan = formatted_plan(reviews.count_useful(spark, sf0001))
    assert read_schemas(plan) == ["useful:bigint"]


def test_state_means_prune_and_push_down(spark, sf0001):
    plan = formatted_plan(reviews.avg_stars_by_state(spark, sf0001))
    assert sorted(read_schemas(plan)) == ["business_id:string,stars:double",
                                          "business_id:string,state:string"]
    assert "IsNotNull(stars)" in plan and "IsNotNull(state)" in plan
    assert "partial_sum" in plan


def test_top_per_state_limits_before_the_shuffle(spark, sf0001):
    plan = executed_plan(reviews.top_businesses_by_state(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 1


@pytest.mark.parametrize("query", [
    reviews.review_profile, reviews.avg_stars_by_clean_state, itemsets.frequent_pairs,
    
])
def test_no_python_rows_or_cartesian_products(spark, sf0001, query):
    plan = executed_plan(query(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert marker not in plan
