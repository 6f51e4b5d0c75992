"""Jobs on the history of reviews, on small rows against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import defaultdict

from revmine.operators import history
from revmine.plans import history as plans
from revmine.plans import reviews as review_plans

START = dt.datetime(2020, 1, 31, 12)
SCHEMA = "review_id string, user_id string, business_id string, stars double, date timestamp"


def reviews(spark):
    """Ties, gaps, a busy business, days that meet at midnight and exactly 24 hours between two rows."""
    hours = [0, 0, 11, 12, 13, 24, 24.0001, 48, 700, 720, 721, 744, 9_000, 20_000, 20_000, 20_024]
    rows = [(f"r{b}{i}", f"u{(i * 7 + b) % 5}", f"b{min(b, 2)}", 1.0 + (i * b) % 9 / 2, START + dt.timedelta(hours=h + b))
            for b in range(5) for i, h in enumerate(hours)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_ratings_before_match_a_plain_look_up(spark):
    rows, table = reviews(spark)
    got = {r.review_id: (r.n_before, r.avg_before) for r in history.rating_before_review(table).collect()}
    for rid, _, business, _, date in rows:
        earlier = [s for _, _, b, s, d in rows if b == business and d < date]
        n, mean = got[rid]
        assert n == len(earlier) and (mean is None if not earlier else abs(mean - sum(earlier) / n) < 1e-9)
    odd = spark.createDataFrame([("b", None, 1.0), (None, START, 1.0), ("b", START, None), ("b", START, 2.0)], "k string, t timestamp, v double")
    assert [tuple(r) for r in history.totals_before(odd, "k", "t", "v").collect()] == [("b", START, 0, 0.0)]


def test_every_pair_within_a_day_is_found_once(spark):
    rows, table = reviews(spark)
    expected = defaultdict(set)
    for (_, u, b, _, d), (_, v, c, _, e) in itertools.permutations(rows, 2):
        if b == c and u < v and abs(d - e) <= dt.timedelta(days=1):
            expected[u, v].add(b)
    got = [tuple(r) for r in history.coordinated_reviewers(table).collect()]
    assert sorted(got) == sorted((u, v, len(b)) for (u, v), b in expected.items())


def test_cube_counts_and_estimates(spark, sf0001, data_root):
    for folder in (sf0001, os.path.join(data_root, "odd")):
        businesses = {r.business_id: r for r in review_plans.load_businesses(spark, folder).collect()}
        n, stars, members = defaultdict(int), defaultdict(float), defaultdict(set)
        for r in review_plans.load_reviews(spark, folder).select("business_id", "user_id", "stars", "date").collect():
            if r.business_id in businesses:
                b = businesses[r.business_id]
                labels = {x.strip(" \t") for x in (b.categories or "").split(",")} - {""} or {"(none)"}
                for state, month in itertools.product((None, b.state_code or "(none)"), (None, r.date.date().replace(day=1))):
                    for label in (None, *labels):
                        key = state, label, month
                        n[key] += 1
                        stars[key] += r.stars
                        members[key].add(r.user_id)
        got = {(r.state, r.category, r.month): r for r in plans.review_cube_job(spark, folder).collect()}
        assert got.keys() == n.keys()
        for key, r in got.items():
            assert r.n_reviews == n[key] and abs(r.avg_stars - stars[key] / n[key]) < 1e-9
            assert abs(r.n_members - len(members[key])) <= 0.05 * len(members[key])


def test_statuses_add_up_to_both_tables(spark, sf0001, tmp_out):
    found, counts = plans.run_reconcile_ratings(spark, f"{sf0001}/reviews.parquet", f"{sf0001}/rating_train.parquet", f"{tmp_out}/out")
    assert sum(counts.values()) == found.count()
    assert found.count() - counts.get("only_reviews", 0) == review_plans.load_rating_train(spark, sf0001).count()
