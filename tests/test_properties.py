"""Queries without reference SQL, checked against brute force, round trips or accuracy."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from revmine.operators import ids, itemsets, recommend
from revmine.plans import itemsets as itemset_plans
from revmine.plans import reviews as review_plans
from revmine.sources.readers import read_named
from tests import brute


def _baskets(pairs) -> list[set[str]]:
    grouped = pairs.groupBy("basket").agg(F.collect_set("item").alias("items")).collect()
    return [set(r["items"]) for r in grouped]


@pytest.mark.parametrize("chunks", [1, 2, 3])
def test_son_equals_fpgrowth_and_brute_force(spark, sf001, chunks):
    pairs, s = itemset_plans._user_pairs(spark, sf001)
    expected = brute.frequent_sets(_baskets(pairs), s)
    for df in (itemsets.son(pairs, s, chunks)[1], itemsets.frequent_itemsets(pairs, s, "fpgrowth"),
               itemsets.frequent_itemsets(pairs.repartition(5), s, "apriori")):
        got = {tuple(r.itemset): r.support for r in df.collect()}
        assert got == expected


def test_son_candidates_are_locally_frequent_and_cover_frequent(spark, sf0001):
    pairs, s = itemset_plans._user_pairs(spark, sf0001)
    rows = pairs.withColumn("chunk", F.pmod(F.conv(F.substring(F.md5("basket"), 1, 8), 16, 10)
                                            .cast("bigint"), F.lit(2))).collect()
    chunk_baskets: dict[int, dict[str, set]] = {}
    for r in rows:
        chunk_baskets.setdefault(r.chunk, {}).setdefault(r.basket, set()).add(r.item)
    n = sum(len(b) for b in chunk_baskets.values())
    expected = set()
    for baskets in chunk_baskets.values():
        local = [b for b in baskets.values()]
        need = math.ceil(s * len(local) / n)
        expected |= {k for k, v in brute.frequent_sets(local, need).items() if v * n >= s * len(local)}
    counted = itemset_plans.itemset_support(spark, sf0001).collect()
    got = {tuple(r.itemset): r.support for r in counted}
    assert set(got) == expected
    all_baskets = [b for c in chunk_baskets.values() for b in c.values()]
    for itemset, support in got.items():
        assert support == sum(1 for b in all_baskets if set(itemset) <= b)
    assert set(brute.frequent_sets(all_baskets, s)) <= set(got)
    lines = itemset_plans.itemset_report_lines(spark, sf0001).collect()
    by_key = {(r.section, r.size): r.line for r in lines}
    ones = sorted(k for k in got if len(k) == 1)
    assert by_key[("Candidates:", 1)] == ",".join(f"('{k[0]}')" for k in ones)


def test_item_based_is_user_based_on_swapped_table(spark, sf001):
    train = recommend.training_ratings(read_named(spark, sf001, "rating_train"))
    queries = read_named(spark, sf001, "rating_queries")
    swap = ["business_id AS user_id", "user_id AS business_id"]
    item = recommend.predict_item_based(train, queries)
    user_swapped = recommend.predict_user_based(train.selectExpr(*swap, "stars"),
                                                queries.selectExpr(*swap, "stars"))
    a = sorted((r.user_id, r.business_id, round(r.prediction, 9)) for r in item.collect())
    b = sorted((r.business_id, r.user_id, round(r.prediction, 9)) for r in user_swapped.collect())
    assert a == b


def test_approximate_distinct_within_five_percent(spark, sf001):
    reviews = read_named(spark, sf001, "reviews")
    exact = reviews.select("user_id").distinct().where("user_id IS NOT NULL").count()
    est = review_plans.approx_distinct_users(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    businesses = read_named(spark, sf001, "businesses")
    exact_by_state = {r.state: r.n for r in reviews.join(businesses.select("business_id", "state"),
                                                         "business_id")
                      .where("state IS NOT NULL AND user_id IS NOT NULL")
                      .groupBy("state").agg(F.count_distinct("user_id").alias("n")).collect()}
    est_by_state = {r.state: r.n_user_estimate
                    for r in review_plans.approx_distinct_users_by_state(spark, sf001).collect()}
    assert set(est_by_state) == set(exact_by_state)
    for state, n in exact_by_state.items():
        assert abs(est_by_state[state] - n) <= 0.05 * n
