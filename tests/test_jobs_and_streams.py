"""End-to-end jobs write their files; streams survive restarts and late files."""

from __future__ import annotations

import json
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from revmine.operators import reviews as review_ops
from revmine.plans import itemsets as itemset_plans
from revmine.plans import reviews as review_plans
from revmine.sources.readers import read_named, table_path
from revmine.streaming import reviews as stream


def _text_lines(folder: str) -> list[str]:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as f:
            lines += f.read().split("\n")
    return lines


def test_state_ranking_job_writes_csv(spark, sf0001, tmp_out):
    out = os.path.join(tmp_out, "ranking")
    top = review_plans.run_state_ranking_job(spark, table_path(sf0001, "reviews"),
                                             table_path(sf0001, "businesses"), out)
    lines = [x for x in _text_lines(out) if x]
    assert lines[0] == "state,stars"
    ranking = review_plans.avg_stars_by_state(spark, sf0001).orderBy("rank").collect()
    assert len(lines) == len(ranking) + 1
    assert [t[0] for t in top] == [r.state for r in ranking[:5]]


def test_profile_job_writes_one_json_object(spark, sf0001, tmp_out):
    out = os.path.join(tmp_out, "profile")
    profile = review_plans.run_review_profile_job(spark, table_path(sf0001, "reviews"), out)
    lines = [x for x in _text_lines(out) if x]
    assert len(lines) == 1
    obj = json.loads(lines[0])
    row = profile.first()
    assert obj["n_user"] == row.n_user
    assert obj["top20_user"][0] == [row.top20_user[0].id, row.top20_user[0]["count"]]


def test_son_job_writes_report(spark, sf0001, tmp_out):
    out = os.path.join(tmp_out, "report")
    pairs, s = itemset_plans._user_pairs(spark, sf0001)
    frequent = itemset_plans.run_son_job(spark, 1, s, table_path(sf0001, "interactions"), out)
    lines = _text_lines(out)
    assert lines[0] == "Candidates:"
    i = lines.index("Frequent Itemsets:")
    sizes = sorted({r.size for r in frequent.collect()})
    body = lines[i + 1:]
    assert [body[2 * k + 1] for k in range(len(sizes))] == [""] * len(sizes)
    assert body[0].startswith("('")


def _split_reviews(spark, data_dir, folder, parts):
    """Write the review table as several files, newest rows first, so older rows arrive late."""
    reviews = read_named(spark, data_dir, "reviews")
    # A global window is fine here: the test table has a few hundred rows.
    ordered = reviews.withColumn("_k", F.ntile(parts).over(
        Window.orderBy(F.desc_nulls_last("date"), "review_id")))
    for k in range(1, parts + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{k}"))
    return reviews


def _move_in(staging, landing, k):
    src = os.path.join(staging, f"part{k}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(landing, f"{k}-{name}"))


def test_streams_restart_without_loss_or_double_count(spark, sf0001, tmp_out):
    staging, landing = os.path.join(tmp_out, "staging"), os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    reviews = _split_reviews(spark, sf0001, staging, 4)
    businesses = read_named(spark, sf0001, "businesses")
    outs = {k: (os.path.join(tmp_out, k), os.path.join(tmp_out, k + "-ckpt"))
            for k in ("profile", "state", "daily")}

    def run_all():
        source = stream.review_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        for q in (stream.start_review_profile(source, *outs["profile"], available_now=True),
                  stream.start_state_stars(source, businesses, *outs["state"], available_now=True),
                  stream.start_daily_business_reviews(source, *outs["daily"],
                                                      available_now=True)):
            q.awaitTermination()

    for k in (1, 2):
        _move_in(staging, landing, k)
    run_all()
    for k in (3, 4):
        _move_in(staging, landing, k)
    run_all()
    run_all()

    profile = stream.read_review_profile(spark, outs["profile"][0]).first().asDict()
    batch = review_ops.review_profile(reviews).first()
    assert profile == {k: batch[k] for k in profile}

    state = {r.state: (round(r.stars, 9), r.n_reviews)
             for r in stream.read_state_stars(spark, outs["state"][0]).collect()}
    expected = {r.state: (round(r.stars, 9), r.n_reviews)
                for r in review_ops.stars_by_state(reviews, businesses).collect()}
    assert state == expected

    daily = {(r.business_id, r.day): (r.n_reviews, r.avg_stars)
             for r in stream.read_daily_business_reviews(spark, outs["daily"][0]).collect()}
    want = (reviews.where("business_id IS NOT NULL AND date IS NOT NULL")
            .groupBy("business_id", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("a")).collect())
    assert daily == {(r.business_id, r.day): (r.n, r.a) for r in want}
