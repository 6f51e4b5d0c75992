"""Readers under declared schemas, and the load steps' counts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from revmine.sources import loaders
from revmine.sources.readers import read_interactions, read_ratings, read_reviews


def test_json_lines_reader_keeps_declared_types(spark, tmp_out):
    path = os.path.join(tmp_out, "reviews.json")
    rows = [{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.5,
             "useful": 2, "text": "fine", "date": "2020-01-02T03:04:05Z", "extra": 1},
            {"review_id": "r2", "user_id": "u2", "business_id": "b1", "stars": 5}]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    df = read_reviews(spark, path)
    assert [c for c in df.columns] == ["review_id", "user_id", "business_id", "stars", "useful",
                                      "funny", "cool", "text", "date"]
    got = {r.review_id: (r.stars, r.useful, r.text) for r in df.collect()}
    assert got == {"r1": (4.5, 2, "fine"), "r2": (5.0, None, None)}


def test_json_lines_reader_fails_on_a_broken_record(spark, tmp_out):
    path = os.path.join(tmp_out, "broken.json")
    with open(path, "w", encoding="utf-8") as f:
        # A deliberately truncated record, made up for the test.
        f.write('{"review_id": "r1", "stars": 4}\n{"review_id": "r2", "stars": \n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_reviews(spark, path).collect()


def test_csv_reader_is_positional_and_drops_repeated_headers(spark, tmp_out):
    path = os.path.join(tmp_out, "visits.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("member,place\nu1,b1\nu1,b1\nuser_id,business_id\nu2,\nu3,b2\n")
    raw = read_interactions(spark, path)
    assert raw.columns == ["user_id", "business_id"]
    clean = loaders.load_interactions(raw)
    assert sorted(tuple(r) for r in clean.collect()) == [("u1", "b1"), ("u1", "b1"), ("u3", "b2")]
    counts = loaders.interaction_load_counts(raw).first()
    assert (counts.n_read, counts.n_header, counts.n_incomplete, counts.n_kept) == (5, 1, 1, 3)


def test_rating_csv_averages_repeated_pairs(spark, tmp_out):
    path = os.path.join(tmp_out, "train.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,business_id,stars\nu1,b1,4\nu1,b1,5\nu2,b1,\nu2,b2,3\n")
    loaded = loaders.load_rating_train(read_ratings(spark, path))
    assert sorted(tuple(r) for r in loaded.collect()) == [("u1", "b1", 4.5, 2), ("u2", "b2", 3.0, 1)]


def test_quarantine_reasons(spark):
    rows = [("r1", "u1", "b1", 4.0, None), ("r2", "u1", "b1", 7.0, "2020-01-01 00:00:00"),
            ("r3", None, "b1", 3.0, "2020-01-01 00:00:00"), ("r4", "u1", "b1", 2.0, "2020-01-01 00:00:00")]
    raw = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                                      "stars double, date string").selectExpr(
        "review_id", "user_id", "business_id", "stars", "CAST(NULL AS BIGINT) AS useful",
        "CAST(NULL AS BIGINT) AS funny", "CAST(NULL AS BIGINT) AS cool", "'t' AS text",
        "CAST(date AS TIMESTAMP) AS date")
    clean, quarantine = loaders.load_reviews(raw)
    assert [r.review_id for r in clean.collect()] == ["r4"]
    assert {r.review_id: r.reason for r in quarantine.collect()} == {
        "r1": "null_date", "r2": "stars_out_of_range", "r3": "null_user_id"}
