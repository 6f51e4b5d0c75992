"""Hand-checked cases on tiny tables built in the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revmine.operators import ids, itemsets, recommend, reviews
from revmine.sources import schemas

REVIEW_ROWS = [
    ("r1", "u1", "b1", 5.0, 2, "great"),
    ("r2", "u1", "b2", 4.5, 0, "ok"),
    ("r3", "u1", "b3", 3.0, 0, ""),
    ("r4", "u2", "b1", 3.0, 1, "so-so"),
    ("r5", "u2", "b3", 5.0, 0, "fine \U0001F600"),
    ("r6", "u3", "b9", 1.0, -1, "bad"),
]


@pytest.fixture(scope="module")
def small_reviews(spark):
    return spark.createDataFrame(
        REVIEW_ROWS, "review_id string, user_id string, business_id string, stars double, "
                     "useful bigint, text string")


@pytest.fixture(scope="module")
def small_businesses(spark):
    return spark.createDataFrame([("b1", "AZ"), ("b2", "AZ"), ("b3", "NV"), ("b4", "WI")],
                                 "business_id string, state string")


def test_profile_counts(small_reviews):
    row = reviews.review_profile(small_reviews).first()
    assert (row.n_review_useful, row.n_review_5_star, row.n_characters) == (2, 2, 6)
    assert (row.n_user, row.n_business) == (3, 4)
    assert [(x.id, x["count"]) for x in row.top20_user] == [("u1", 3), ("u2", 2), ("u3", 1)]
    assert [(x.id, x["count"]) for x in row.top20_business] == [
        ("b1", 2), ("b3", 2), ("b2", 1), ("b9", 1)]


def test_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], schemas.REVIEWS)
    row = reviews.review_profile(empty).first()
    assert (row.n_review_useful, row.n_review_5_star, row.n_characters) == (0, 0, None)
    assert (row.n_user, row.top20_user, row.n_business, row.top20_business) == (0, [], 0, [])


def test_state_means_truncated_and_exact(small_reviews, small_businesses):
    trunc = [(r.state, r.stars, r.rank) for r in
             reviews.avg_stars_by_state(small_reviews, small_businesses).orderBy("rank").collect()]
    assert trunc == [("AZ", 4.0, 1), ("NV", 4.0, 2)]
    exact = reviews.avg_stars_by_state(small_reviews, small_businesses, truncate=False)
    got = {r.state: round(r.stars, 6) for r in exact.collect()}
    assert got == {"AZ": 4.166667, "NV": 4.0}
    assert reviews.attach_state(small_reviews, small_businesses).count() == 5


BASE = {"1": "abc", "2": "abcd", "3": "ab", "4": "cd"}


def _pairs(spark, baskets: dict[str, list[str] | str]):
    rows = [(k, item) for k, items in baskets.items() for item in items]
    return itemsets.basket_items(
        spark.createDataFrame(rows, "user_id string, business_id string"), "user_id", "business_id")


def _sets(df):
    return sorted(("".join(r.itemset), r.support) for r in df.collect())


@pytest.mark.parametrize("method", ["fpgrowth", "apriori", "son"])
def test_frequent_itemsets_base(spark, method):
    got = _sets(itemsets.frequent_itemsets(_pairs(spark, BASE), 2, method))
    assert got == sorted([("a", 3), ("b", 3), ("c", 3), ("d", 2), ("ab", 3), ("ac", 2),
                          ("bc", 2), ("cd", 2), ("abc", 2)])


def test_transposed_baskets(spark):
    rows = [(k, item) for k, items in BASE.items() for item in items]
    visits = spark.createDataFrame(rows, "user_id string, business_id string")
    pairs = itemsets.basket_items(visits, "business_id", "user_id")
    assert _sets(itemsets.frequent_itemsets(pairs, 3, "son")) == [("1", 3), ("12", 3), ("2", 4)]


def test_nothing_frequent(spark):
    for method in ("fpgrowth", "apriori", "son"):
        assert itemsets.frequent_itemsets(_pairs(spark, BASE), 5, method).count() == 0


def test_qualified_counts_repeated_rows(spark):
    visits = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("2", "b")],
                                   "user_id string, business_id string")
    kept = itemsets.qualified_baskets(visits, 2).collect()
    assert [(r.user_id, r.items, r.n_rows) for r in kept] == [("1", ["a", "b"], 3)]


def test_extend_needs_every_pair(spark):
    level = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("b", "d")],
                                  "item_1 string, item_2 string")
    assert [r.itemset for r in itemsets.extend_itemsets(level).collect()] == [["a", "b", "c"]]


def test_items_are_whole_ids(spark):
    pairs = _pairs(spark, {"1": ["12"], "2": ["1", "2"]})
    cands = spark.createDataFrame([(["12"],), (["1"],), (["2"],)], "itemset array<string>")
    got = {tuple(r.itemset): r.support for r in itemsets.itemset_support(pairs, cands).collect()}
    assert got[("12",)] == 1


def test_binary_string_order(spark):
    visits = spark.createDataFrame([("u", "98"), ("u", "100")], "user_id string, business_id string")
    assert itemsets.baskets(visits, "user_id", "business_id").first().items == ["100", "98"]


def test_report_lines(spark):
    pairs = _pairs(spark, BASE)
    counted, frequent = itemsets.son(pairs, 3, 2)
    lines = {(r.section, r.size): r.line
             for r in itemsets.itemset_report_lines(counted, frequent).collect()}
    assert lines[("Frequent Itemsets:", 1)] == "('a'),('b'),('c')"
    assert lines[("Frequent Itemsets:", 2)] == "('a', 'b')"


TRAIN = [("A", "x", 5.0), ("A", "y", 3.0), ("A", "z", 4.0), ("B", "x", 4.0), ("B", "y", 2.0),
         ("B", "t", 5.0), ("C", "x", 1.0), ("C", "y", 5.0), ("C", "t", 2.0), ("D", "t", 4.0)]
QUERIES = [("A", "t"), ("B", "z"), ("D", "y"), ("N", "t"), ("A", "n"), ("N", "n")]


@pytest.fixture(scope="module")
def ratings(spark):
    train = recommend.training_ratings(
        spark.createDataFrame(TRAIN, "user_id string, business_id string, stars double"))
    queries = spark.createDataFrame(QUERIES, "user_id string, business_id string")
    return train, queries


def test_pearson_weights(ratings):
    train, _ = ratings
    w = {(r.user_id_1, r.user_id_2): round(r.weight, 6)
         for r in recommend.pearson_weights(train, "user_id", "business_id").collect()}
    assert w[("A", "B")] == 1.0 and w[("A", "C")] == -1.0 and w[("B", "D")] == 0.1


def test_user_and_item_based_predictions(ratings):
    train, queries = ratings
    user = {(r.user_id, r.business_id): round(r.prediction, 6)
            for r in recommend.predict_user_based(train, queries).collect()}
    item = {(r.user_id, r.business_id): round(r.prediction, 6)
            for r in recommend.predict_item_based(train, queries).collect()}
    assert user == {("A", "t"): 5.0, ("B", "z"): 3.666667, ("D", "y"): 3.833333,
                    ("N", "t"): 4.0, ("A", "n"): 4.0, ("N", "n"): 1.0}
    assert item == {("A", "t"): 5.0, ("B", "z"): 4.333333, ("D", "y"): 2.833333,
                    ("N", "t"): 3.666667, ("A", "n"): 4.666667, ("N", "n"): 1.0}


def test_members_who_share_only_a_popular_business_are_not_paired(spark, monkeypatch):
    written, write = {}, recommend.materialize
    monkeypatch.setattr(recommend, "materialize", lambda df, name: written.setdefault(name, write(df, name)))
    rows = [r for i in range(20) for r in ((f"a{i}", "hot", 4.0), (f"a{i}", f"own{i}", 2.0), (f"v{i}", "hot", 3.0), (f"v{i}", "new", 4.0))]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    queries = spark.createDataFrame([(f"a{i}", "new") for i in range(20)], "user_id string, business_id string")
    assert [r.prediction for r in recommend.predict_user_based(train, queries).collect()] == [pytest.approx(4.0)] * 20
    assert written["co-ratings"].where("a <> v").count() == 0


def test_fill_uses_mean_of_distinct_scored_pairs(spark):
    scored = spark.createDataFrame(
        [("A", "x", 2.0), ("A", "x", 2.0), ("B", "x", 5.0), ("N", "x", float("nan"))],
        "user_id string, business_id string, score double")
    fallback = spark.createDataFrame([(3.0,)], "fallback double")
    out = {r.user_id: (r.prediction, r.filled)
           for r in recommend.fill_cold_start(scored, fallback).collect()}
    assert out["N"] == (3.5, True) and out["B"] == (5.0, False)


def _edges(spark, text):
    return spark.createDataFrame([tuple(e) for e in text.split()], "src string, dst string")


def test_association_rules(spark):
    visits = [(u, b) for u in "1234" for b in "ab"] + [("5", "a"), ("6", "c"), ("1", "c"), ("2", "c")]
    pairs = itemsets.basket_items(spark.createDataFrame(visits, "user string, item string"), "user", "item")
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, round(r.lift, 6))
           for r in itemsets.association_rules(pairs, 2, 0.6).collect()}
    assert got == {
        (("a",), "b"): (4, 0.8, 1.2), (("b",), "a"): (4, 1.0, 1.2),
        (("c",), "a"): (2, 2 / 3, 0.8), (("c",), "b"): (2, 2 / 3, 1.0),
        (("a", "c"), "b"): (2, 1.0, 1.5), (("b", "c"), "a"): (2, 1.0, 1.2)}


def _with_long_basket(spark, others: list[str]):
    """One basket of 3,000 items that are all frequent at a support of 2, and baskets of the items named by letters."""
    rows = [(basket, f"{n:04}") for n in range(3000) for basket in ("long", f"own {n}")]
    rows += [("long", item) for item in sorted(set("".join(others)))] + [(str(n), item) for n, items in enumerate(others) for item in items]
    return spark.createDataFrame(rows, "basket string, item string")


def test_association_rules_with_a_long_basket(spark):
    rules = itemsets.association_rules(_with_long_basket(spark, ["ab", "b"]), 2, 0.6).collect()
    assert {(tuple(r.antecedent), r.consequent, r.support, r.confidence) for r in rules} == {(("a",), "b", 2, 1.0), (("b",), "a", 2, 2 / 3)}


def test_candidates_of_all_sizes_with_a_long_basket(spark):
    frequent = itemsets.frequent_itemsets(_with_long_basket(spark, ["ab", "ac", "bc"]), 2)
    assert [tuple(r) for r in itemsets.extend_itemsets_all_sizes(frequent).collect()] == [(["a", "b", "c"], 3)]


def test_pairs_of_a_popular_item_do_not_all_propose_unions(spark):
    others = [f"b{i:03}" for i in range(200)]
    pairs = [(["a", x],) for x in others] + [([x, y],) for x, y in zip(others, others[1:])]
    frequent = spark.createDataFrame(pairs, "itemset array<string>")
    assert itemsets._unions(itemsets._numbered_sets(frequent)[0]).count() < 2 * len(pairs)
    found = sorted(r["itemset"] for r in itemsets.extend_itemsets_all_sizes(frequent).collect())
    assert found == [["a", x, y] for x, y in zip(others, others[1:])]


def test_latest_rating_is_held_back(spark):
    rows = [("u", "a", 2.0, 1), ("u", "a", 4.0, 3), ("u", "a", 5.0, 3), ("u", "b", 1.0, 3), ("u", "c", 9.0, 9),
            ("v", "a", 3.0, 1), ("v", "b", None, 2), (None, "b", 3.0, 2)]
    table = spark.createDataFrame(rows, "user_id string, business_id string, stars double, day int") \
        .withColumn("date", F.timestamp_seconds(F.col("day") * 86400))
    got = {tuple(r) for r in recommend.split_ratings(table).collect()}
    assert got == {("u", "a", 5.0, "validation"), ("u", "b", 1.0, "train"), ("v", "a", 3.0, "train")}
