"""Streaming queries run over the review table until every file has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.session import scratch_path
from revmine.sources.readers import read_named
from revmine.streaming import bouts, members, versions
from revmine.streaming import reviews as stream


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _files(data_dir: str, table: str) -> str:
    """A table as a glob, which a stream reads whether it is one file or a folder of parts."""
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def _reviews(data_dir: str) -> str:
    return _files(data_dir, "reviews")


def review_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "profile-stream"), scratch_path(spark, "profile-stream-ckpt")
    source = stream.review_stream(spark, _reviews(data_dir))
    _run_to_end(stream.start_review_profile(source, out, ckpt, available_now=True))
    return stream.read_review_profile(spark, out)


def state_stars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "state-stream"), scratch_path(spark, "state-stream-ckpt")
    source = stream.review_stream(spark, _reviews(data_dir))
    businesses = read_named(spark, data_dir, "businesses")
    _run_to_end(stream.start_state_stars(source, businesses, out, ckpt, available_now=True))
    return stream.read_state_stars(spark, out)


def daily_business_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "daily-stream"), scratch_path(spark, "daily-stream-ckpt")
    source = stream.review_stream(spark, _reviews(data_dir))
    _run_to_end(stream.start_daily_business_reviews(source, out, ckpt, available_now=True))
    return stream.read_daily_business_reviews(spark, out)


def review_bouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's bouts of reviews: runs without a gap of seven days."""
    out, ckpt = scratch_path(spark, "bouts-stream"), scratch_path(spark, "bouts-stream-ckpt")
    _run_to_end(bouts.start_review_bouts(stream.review_stream(spark, _reviews(data_dir)), out, ckpt, available_now=True))
    return bouts.read_review_bouts(spark, out)


def review_versions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review with the time from and to which it was in force."""
    out, ckpt = scratch_path(spark, "versions-stream"), scratch_path(spark, "versions-stream-ckpt")
    _run_to_end(versions.start_review_versions(stream.review_stream(spark, _reviews(data_dir)), out, ckpt, available_now=True))
    return versions.read_review_versions(spark, out)


def new_member_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who posted a review within 30 days of joining."""
    out, ckpt = scratch_path(spark, "new-members-stream"), scratch_path(spark, "new-members-stream-ckpt")
    joined = members.member_stream(spark, _files(data_dir, "users"))
    _run_to_end(members.start_new_member_reviews(joined, stream.review_stream(spark, _reviews(data_dir)), out, ckpt, available_now=True))
    return members.read_new_member_reviews(spark, out)


# --- reference SQL over the same tables (DuckDB dialect) ----------------------

REVIEW_PROFILE_STREAM_SQL = """
SELECT count(*) FILTER (WHERE useful > 0) AS n_review_useful,
       count(*) FILTER (WHERE trunc(stars) = 5) AS n_review_5_star,
       CAST(max(length(text)) AS BIGINT) AS n_characters,
       count(DISTINCT user_id) AS n_user, count(DISTINCT business_id) AS n_business
FROM reviews"""

STATE_STARS_STREAM_SQL = """
SELECT b.state, avg(trunc(r.stars)) AS stars, count(*) AS n_reviews
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE r.stars IS NOT NULL AND b.state IS NOT NULL GROUP BY b.state"""

DAILY_BUSINESS_REVIEWS_STREAM_SQL = """
SELECT business_id, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_reviews,
       avg(stars) AS avg_stars
FROM reviews WHERE business_id IS NOT NULL AND date IS NOT NULL
GROUP BY business_id, day"""

REVIEW_BOUTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT user_id, review_id, date FROM reviews WHERE date IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT *, coalesce(date - lag(date) OVER w >= INTERVAL 168 HOURS, true) AS starts FROM r WINDOW w AS (PARTITION BY user_id ORDER BY date)),
b AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY date, starts DESC ROWS UNBOUNDED PRECEDING) AS bout FROM s)
SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT review_id) AS n_reviews FROM b GROUP BY user_id, bout"""

REVIEW_VERSIONS_STREAM_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY review_id, date ORDER BY text DESC NULLS LAST, user_id DESC, business_id DESC, stars DESC) AS n
  FROM reviews WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND date IS NOT NULL AND stars BETWEEN 1 AND 5)
SELECT review_id, user_id, business_id, stars, text, date AS valid_from, lead(date) OVER (PARTITION BY review_id ORDER BY date) AS valid_to
FROM v WHERE n = 1"""

NEW_MEMBER_REVIEWS_STREAM_SQL = """
SELECT u.user_id, u.member_since, min(r.date) AS first_review, count(DISTINCT r.review_id) AS n_reviews
FROM (SELECT DISTINCT user_id, member_since FROM users) u JOIN reviews r
  ON r.user_id = u.user_id AND r.date BETWEEN u.member_since AND u.member_since + INTERVAL 720 HOURS
GROUP BY u.user_id, u.member_since"""
