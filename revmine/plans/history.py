"""Jobs on the history of reviews: earlier ratings, recent ratings, coordinated members, totals, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.operators import history as ops
from revmine.operators.keywords import distinctive_words
from revmine.operators.recommend import split_ratings
from revmine.plans import recommend, reviews
from revmine.session import scratch_path
from revmine.sources import loaders
from revmine.sources.readers import read_businesses, read_ratings, read_reviews, table_path


def _write(found: DataFrame, out_path: str) -> DataFrame:
    found.write.mode("overwrite").parquet(out_path)
    return found.sparkSession.read.parquet(out_path)


def _current(spark: SparkSession, reviews_path: str) -> DataFrame:
    return loaders.load_reviews(read_reviews(spark, reviews_path))[0]


def rating_before_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_rating_before_review(spark, table_path(data_dir, "reviews"), scratch_path(spark, "rating-before-review"))


def run_rating_before_review(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """Write each review with the mean rating its business had just before it."""
    return _write(ops.rating_before_review(_current(spark, reviews_path)), out_path)


def business_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_business_keywords(spark, table_path(data_dir, "reviews"), scratch_path(spark, "business-keywords"))


def run_business_keywords(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """Write the ten words that best set each business's reviews apart from those of others."""
    return _write(distinctive_words(_current(spark, reviews_path), "business_id"), out_path)


def coordinated_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_coordinated_reviewers(spark, table_path(data_dir, "reviews"), scratch_path(spark, "coordinated-reviewers"))


def run_coordinated_reviewers(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """Write the pairs of members who review the same businesses within a day of each other."""
    return _write(ops.coordinated_reviewers(_current(spark, reviews_path)), out_path)


def recent_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_recent_rating(spark, table_path(data_dir, "reviews"), scratch_path(spark, "recent-rating"))


def run_recent_rating(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """Write each business's ratings of the last 30 days beside all so far, day by day."""
    return _write(ops.recent_ratings(_current(spark, reviews_path)), out_path)


def reconcile_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reconcile_ratings(spark, table_path(data_dir, "reviews"), table_path(data_dir, "rating_train"),
                                 scratch_path(spark, "reconciled-ratings"))[0]


def run_reconcile_ratings(spark: SparkSession, reviews_path: str, training_path: str, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write how the training ratings differ from those the reviews give; returns it and the pairs per status."""
    training = loaders.load_rating_train(read_ratings(spark, training_path))
    found = _write(ops.reconcile_ratings(split_ratings(read_reviews(spark, reviews_path)), training), out_path)
    return found, {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}


def review_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_review_cube(spark, table_path(data_dir, "reviews"), table_path(data_dir, "businesses"), scratch_path(spark, "review-cube"))


def run_review_cube(spark: SparkSession, reviews_path: str, businesses_path: str, out_path: str) -> DataFrame:
    """Write reviews, mean stars and reviewers for every combination of state, category and month."""
    businesses = loaders.load_businesses(read_businesses(spark, businesses_path))
    return _write(ops.review_cube(_current(spark, reviews_path), businesses), out_path)


# --- reference SQL over the same tables (DuckDB dialect) ----------------------

_CURRENT = f"cur_reviews AS ({reviews.LOAD_REVIEWS_SQL})"

RATING_BEFORE_REVIEW_JOB_SQL = f"""WITH {_CURRENT}
SELECT review_id, business_id, date, stars, count(*) OVER w AS n_before, avg(stars) OVER w AS avg_before
FROM cur_reviews
WINDOW w AS (PARTITION BY business_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

COORDINATED_REVIEWERS_JOB_SQL = f"""WITH {_CURRENT}
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(DISTINCT a.business_id) AS n_businesses
FROM cur_reviews a JOIN cur_reviews b ON a.business_id = b.business_id AND a.user_id < b.user_id
  AND abs(epoch_us(a.date) - epoch_us(b.date)) <= 86400000000
GROUP BY a.user_id, b.user_id"""

RECENT_RATING_JOB_SQL = f"""WITH {_CURRENT},
days AS (SELECT business_id, CAST(date AS DATE) AS day, count(*) AS n, sum(stars) AS s FROM cur_reviews GROUP BY ALL)
SELECT d.business_id, d.day, CAST(sum(e.n) FILTER (WHERE e.day > d.day - 30) AS BIGINT) AS n_recent,
       sum(e.s) FILTER (WHERE e.day > d.day - 30) / sum(e.n) FILTER (WHERE e.day > d.day - 30) AS avg_recent,
       sum(e.s) / sum(e.n) AS avg_so_far
FROM days d JOIN days e ON e.business_id = d.business_id AND e.day <= d.day
GROUP BY d.business_id, d.day"""

RECONCILE_RATINGS_JOB_SQL = f"""
WITH r AS ({recommend.RATING_SPLIT_JOB_SQL}), t AS ({reviews.LOAD_RATING_TRAIN_SQL})
SELECT user_id, business_id, r.stars AS review_stars, t.stars AS training_stars,
       CASE WHEN t.stars IS NULL THEN 'only_reviews' WHEN r.stars IS NULL THEN 'only_training'
            WHEN abs(r.stars - t.stars) <= 1e-9 THEN 'same' ELSE 'changed' END AS status
FROM r FULL JOIN t USING (user_id, business_id)"""

BUSINESS_KEYWORDS_JOB_SQL = rf"""
WITH {reviews._VALID_REVIEWS_CTE},
w AS (SELECT business_id, unnest(regexp_extract_all(lower(text), '\p{{L}}+')) AS word FROM cur),
u AS (SELECT business_id, word, count(*) AS n_uses FROM w GROUP BY business_id, word),
d AS (SELECT word, count(*) AS n_keys FROM u GROUP BY word),
s AS (SELECT business_id, word, n_uses, n_uses * ln((SELECT count(DISTINCT business_id) FROM u) / n_keys) AS score
      FROM u JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word) AS rank
      FROM s WHERE round(score, 9) > 0)
SELECT business_id, CAST(rank AS INTEGER) AS rank, word, n_uses, score FROM r WHERE rank <= 10"""
