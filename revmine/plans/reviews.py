"""Review analytics over a folder of tables, the load steps and their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.functions.columns import utc_day
from revmine.operators import reviews as ops
from revmine.sources import loaders, sinks
from revmine.sources.readers import read_businesses, read_named, read_reviews


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "reviews")


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "businesses")


# --- load steps -------------------------------------------------------------

def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_reviews(_reviews(spark, data_dir))[0]


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_businesses(_businesses(spark, data_dir))


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_interactions(read_named(spark, data_dir, "interactions"))


def load_rating_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_rating_train(read_named(spark, data_dir, "rating_train"))


def run_load_reviews(spark: SparkSession, reviews_path: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/reviews`` (cleaned) and ``<out_dir>/quarantine``."""
    clean, quarantine = loaders.load_reviews(read_reviews(spark, reviews_path))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/reviews")
    return spark.read.parquet(f"{out_dir}/reviews")


def run_load_businesses(spark: SparkSession, businesses_path: str, out_dir: str) -> DataFrame:
    loaders.load_businesses(read_businesses(spark, businesses_path)) \
        .write.mode("overwrite").parquet(f"{out_dir}/businesses")
    return spark.read.parquet(f"{out_dir}/businesses")


# --- profile counts -----------------------------------------------------------

def count_useful(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_useful(_reviews(spark, data_dir))


def count_five_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_five_star(_reviews(spark, data_dir), truncate=True)


def count_five_star_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_five_star(_reviews(spark, data_dir), truncate=False)


def max_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_text_length(_reviews(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_count(_reviews(spark, data_dir), "user_id", "n_user")


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_count(_reviews(spark, data_dir), "business_id", "n_business")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_by_count(_reviews(spark, data_dir), "user_id", 20)


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_by_count(_reviews(spark, data_dir), "business_id", 20)


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.review_profile(_reviews(spark, data_dir))


def review_profile_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.review_profile(load_reviews(spark, data_dir))


def profile_json_value(profile: DataFrame) -> DataFrame:
    """The profile as one JSON object; top lists become ``[id, count]`` pairs."""
    def pairs(name: str):
        return F.expr(
            f"transform({name}, x -> parse_json(concat('[', "
            "substring(to_json(array(x.id)), 2, length(to_json(array(x.id))) - 2), ',', "
            "cast(x.count AS STRING), ']')))")
    return profile.select(
        "n_review_useful", "n_review_5_star", "n_characters", "n_user",
        pairs("top20_user").alias("top20_user"), "n_business",
        pairs("top20_business").alias("top20_business"))


def review_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_profile(spark, data_dir)


def run_review_profile_job(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """Read raw reviews, write the profile as one JSON object, return the profile."""
    profile = ops.review_profile(read_reviews(spark, reviews_path))
    sinks.write_json_object(profile_json_value(profile), out_path)
    return profile


# --- state ranking ------------------------------------------------------------

def attach_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attach_state(_reviews(spark, data_dir), _businesses(spark, data_dir))


def avg_stars_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_stars_by_state(_reviews(spark, data_dir), _businesses(spark, data_dir))


def avg_stars_by_state_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_stars_by_state(_reviews(spark, data_dir), _businesses(spark, data_dir),
                                  truncate=False)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_states(_reviews(spark, data_dir), _businesses(spark, data_dir), 5)


def avg_stars_by_clean_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_stars_by_clean_state(load_reviews(spark, data_dir),
                                        load_businesses(spark, data_dir))


def state_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_stars_by_state(spark, data_dir).orderBy("rank").select("state", "stars")


def run_state_ranking_job(spark: SparkSession, reviews_path: str, businesses_path: str,
                          out_path: str) -> list[tuple[str, float]]:
    """Write the state ranking as CSV (header ``state,stars``); return the top five."""
    ranking = ops.avg_stars_by_state(read_reviews(spark, reviews_path),
                                     read_businesses(spark, businesses_path))
    sinks.write_csv(ranking.select("state", "stars", "rank"), out_path,
                    order_by=["rank"], single_file=True, drop=["rank"])
    return [(r["state"], r["stars"]) for r in ranking.where(F.col("rank") <= 5)
            .orderBy("rank").collect()]


# --- per-business and per-state summaries ------------------------------------

def business_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.business_review_summary(_reviews(spark, data_dir))


def top_businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_businesses_by_state(_reviews(spark, data_dir), _businesses(spark, data_dir))


def review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.review_quality_report(_reviews(spark, data_dir), _businesses(spark, data_dir),
                                     read_named(spark, data_dir, "users"))


def category_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_review_summary(load_reviews(spark, data_dir),
                                       load_businesses(spark, data_dir))


def elite_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.elite_member_activity(load_reviews(spark, data_dir),
                                     read_named(spark, data_dir, "users"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_users(_reviews(spark, data_dir))


def approx_distinct_users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_users_by_state(_reviews(spark, data_dir),
                                              _businesses(spark, data_dir))


def review_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and mean stars per business and UTC month, to spot rating drift."""
    rows = read_named(spark, data_dir, "reviews").where("date is not null")
    return (rows.groupBy("business_id", F.trunc(utc_day(F.col("date")), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))


# --- reference SQL over the same tables (DuckDB dialect) ----------------------

_VALID_REVIEWS_CTE = """
valid AS (
  SELECT * FROM reviews
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
    AND date IS NOT NULL AND stars IS NOT NULL AND stars >= 1 AND stars <= 5),
cur AS (
  SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                     ORDER BY date DESC, text DESC NULLS LAST,
                                              user_id DESC NULLS LAST,
                                              business_id DESC NULLS LAST,
                                              stars DESC NULLS LAST, useful DESC NULLS LAST,
                                              funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn
        FROM valid)
  WHERE rn = 1)"""

_CLEAN_BUSINESSES_CTE = r"""
biz AS (
  SELECT business_id, name, address, city, state,
         nullif(upper(regexp_replace(state, '^\s+|\s+$', '', 'g')), '') AS state_code,
         postal_code, latitude, longitude, stars, review_count, is_open, categories
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id
                                     ORDER BY review_count DESC, stars DESC, is_open DESC,
                                              name DESC NULLS LAST, address DESC NULLS LAST,
                                              city DESC NULLS LAST, state DESC NULLS LAST,
                                              postal_code DESC NULLS LAST,
                                              latitude DESC NULLS LAST,
                                              longitude DESC NULLS LAST,
                                              categories DESC NULLS LAST) AS rn
        FROM businesses WHERE business_id IS NOT NULL)
  WHERE rn = 1)"""

LOAD_REVIEWS_SQL = f"WITH {_VALID_REVIEWS_CTE} SELECT * FROM cur"

LOAD_BUSINESSES_SQL = f"WITH {_CLEAN_BUSINESSES_CTE} SELECT * FROM biz"

LOAD_INTERACTIONS_SQL = """
SELECT user_id, business_id FROM interactions
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  AND NOT (user_id = 'user_id' AND business_id = 'business_id')"""

LOAD_RATING_TRAIN_SQL = """
SELECT user_id, business_id, avg(stars) AS stars, count(*) AS n_ratings
FROM rating_train
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
GROUP BY user_id, business_id"""

COUNT_USEFUL_SQL = "SELECT count(*) FILTER (WHERE useful > 0) AS n_review_useful FROM reviews"

COUNT_FIVE_STAR_SQL = """
SELECT count(*) FILTER (WHERE trunc(stars) = 5) AS n_review_5_star FROM reviews"""

COUNT_FIVE_STAR_EXACT_SQL = """
SELECT count(*) FILTER (WHERE stars = 5.0) AS n_review_5_star FROM reviews"""

MAX_TEXT_LENGTH_SQL = "SELECT CAST(max(length(text)) AS BIGINT) AS n_characters FROM reviews"

DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n_user FROM reviews"

DISTINCT_BUSINESSES_SQL = "SELECT count(DISTINCT business_id) AS n_business FROM reviews"


def _top_by_count_sql(key: str) -> str:
    return f"""
SELECT {key}, review_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {key}, count(*) AS review_count,
         row_number() OVER (ORDER BY count(*) DESC, {key}) AS rank
  FROM reviews WHERE {key} IS NOT NULL GROUP BY {key})
WHERE rank <= 20"""


TOP_USERS_SQL = _top_by_count_sql("user_id")

TOP_BUSINESSES_SQL = _top_by_count_sql("business_id")


def _profile_sql(source: str, ctes: str = "") -> str:
    def top(key: str) -> str:
        return f"""(SELECT coalesce(list(struct_pack(id := {key}, count := n)
                                 ORDER BY n DESC, {key}), [])
            FROM (SELECT {key}, count(*) AS n FROM {source} WHERE {key} IS NOT NULL
                  GROUP BY {key} ORDER BY n DESC, {key} LIMIT 20))"""
    return f"""{('WITH ' + ctes) if ctes else ''}
SELECT (SELECT count(*) FILTER (WHERE useful > 0) FROM {source}) AS n_review_useful,
       (SELECT count(*) FILTER (WHERE trunc(stars) = 5) FROM {source}) AS n_review_5_star,
       (SELECT CAST(max(length(text)) AS BIGINT) FROM {source}) AS n_characters,
       (SELECT count(DISTINCT user_id) FROM {source}) AS n_user,
       {top('user_id')} AS top20_user,
       (SELECT count(DISTINCT business_id) FROM {source}) AS n_business,
       {top('business_id')} AS top20_business"""


REVIEW_PROFILE_SQL = _profile_sql("reviews")

REVIEW_PROFILE_CLEAN_SQL = _profile_sql("cur", _VALID_REVIEWS_CTE)

ATTACH_STATE_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.useful, r.text, b.state
FROM reviews r JOIN businesses b ON r.business_id = b.business_id"""


def _state_ranking_sql(stars_expr: str, limit: int | None = None) -> str:
    where = f"WHERE rank <= {limit}" if limit else ""
    return f"""
SELECT state, stars, rank FROM (
  SELECT state, stars,
         CAST(row_number() OVER (ORDER BY round(stars, 9) DESC, state) AS INTEGER) AS rank
  FROM (SELECT b.state, avg({stars_expr}) AS stars
        FROM reviews r JOIN businesses b ON r.business_id = b.business_id
        WHERE r.stars IS NOT NULL AND b.state IS NOT NULL
        GROUP BY b.state))
{where}"""


AVG_STARS_BY_STATE_SQL = _state_ranking_sql("trunc(r.stars)")

AVG_STARS_BY_STATE_EXACT_SQL = _state_ranking_sql("r.stars")

TOP_STATES_SQL = _state_ranking_sql("trunc(r.stars)", 5)

STATE_RANKING_JOB_SQL = f"SELECT state, stars FROM ({AVG_STARS_BY_STATE_SQL}) ORDER BY rank"

AVG_STARS_BY_CLEAN_STATE_SQL = f"""
WITH {_VALID_REVIEWS_CTE}, {_CLEAN_BUSINESSES_CTE}
SELECT state_code, stars, n_reviews,
       CAST(row_number() OVER (ORDER BY round(stars, 9) DESC, state_code) AS INTEGER) AS rank
FROM (SELECT b.state_code, avg(trunc(c.stars)) AS stars, count(*) AS n_reviews
      FROM cur c JOIN biz b ON c.business_id = b.business_id
      WHERE b.state_code IS NOT NULL
      GROUP BY b.state_code)"""

BUSINESS_REVIEW_SUMMARY_SQL = """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       avg(stars) AS avg_stars, CAST(coalesce(sum(useful), 0) AS BIGINT) AS useful_total,
       min(date) AS first_date, max(date) AS last_date
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id"""

TOP_BUSINESSES_BY_STATE_SQL = """
WITH c AS (SELECT business_id, count(*) AS n_reviews FROM reviews
           WHERE business_id IS NOT NULL GROUP BY business_id),
     s AS (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL),
     j AS (SELECT s.state, c.business_id, c.n_reviews,
                  row_number() OVER (PARTITION BY s.state
                                     ORDER BY c.n_reviews DESC, c.business_id) AS rank
           FROM c JOIN s ON c.business_id = s.business_id)
SELECT state, CAST(rank AS INTEGER) AS rank, business_id, n_reviews FROM j WHERE rank <= 3"""

REVIEW_QUALITY_REPORT_SQL = """
SELECT 'null_stars' AS "check", count(*) FILTER (WHERE stars IS NULL) AS n_rows FROM reviews
UNION ALL SELECT 'stars_out_of_range', count(*) FILTER (WHERE stars < 1 OR stars > 5) FROM reviews
UNION ALL SELECT 'fractional_stars', count(*) FILTER (WHERE stars <> floor(stars)) FROM reviews
UNION ALL SELECT 'null_useful', count(*) FILTER (WHERE useful IS NULL) FROM reviews
UNION ALL SELECT 'negative_useful', count(*) FILTER (WHERE useful < 0) FROM reviews
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE text IS NULL) FROM reviews
UNION ALL SELECT 'empty_text', count(*) FILTER (WHERE length(text) = 0) FROM reviews
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM reviews
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM reviews
  GROUP BY review_id, user_id, business_id, stars, useful, funny, cool, text, date)
UNION ALL SELECT 'repeated_review_id', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id)
UNION ALL SELECT 'unknown_business', count(*) FROM reviews r
  WHERE r.business_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
UNION ALL SELECT 'unknown_user', count(*) FROM reviews r
  WHERE r.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)"""

CATEGORY_REVIEW_SUMMARY_SQL = f"""
WITH {_VALID_REVIEWS_CTE}, {_CLEAN_BUSINESSES_CTE},
lab AS (SELECT DISTINCT business_id, category FROM (
          SELECT business_id, trim(unnest(string_split(categories, ','))) AS category
          FROM biz WHERE categories IS NOT NULL)
        WHERE category <> ''),
per AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM cur GROUP BY business_id)
SELECT category, count(*) AS n_businesses, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n_reviews,
       sum(per.s) / sum(per.n) AS avg_stars
FROM lab LEFT JOIN per ON per.business_id = lab.business_id GROUP BY category"""

ELITE_MEMBER_ACTIVITY_SQL = f"""
WITH {_VALID_REVIEWS_CTE},
yrs AS (SELECT DISTINCT user_id, elite_year FROM (
          SELECT user_id, trim(unnest(string_split(elite, ','))) AS elite_year
          FROM users WHERE user_id IS NOT NULL AND elite IS NOT NULL)
        WHERE elite_year <> ''),
per AS (SELECT user_id, count(*) AS n, sum(stars) AS s FROM cur GROUP BY user_id)
SELECT elite_year, count(*) AS n_members, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n_reviews,
       sum(per.s) / sum(per.n) AS avg_stars
FROM yrs LEFT JOIN per ON per.user_id = yrs.user_id GROUP BY elite_year"""

REVIEW_MONTH_TREND_SQL = """
SELECT business_id, CAST(date_trunc('month', date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_reviews, avg(stars) AS avg_stars
FROM reviews WHERE date IS NOT NULL GROUP BY business_id, month"""
