"""Review analytics: profile counts, top lists and per-state star ratings.

Aggregations run map-side first. State statistics pre-aggregate reviews per
business before joining the business table, so the join moves one row per
business instead of one per review, and a business holding a large share of
all reviews is already combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import truncate_toward_zero

# Means within this distance rank as equal; ties then fall to the name.
RANK_TOLERANCE_DIGITS = 9


def count_useful(reviews: DataFrame) -> DataFrame:
    """One row: rows with ``useful > 0``."""
    return reviews.agg(F.count_if(F.col("useful") > 0).alias("n_review_useful"))


def five_star_condition(truncate: bool = True) -> Column:
    stars = truncate_toward_zero(F.col("stars")) if truncate else F.col("stars")
    return stars == F.lit(5.0)


def count_five_star(reviews: DataFrame, truncate: bool = True) -> DataFrame:
    """One row: rows whose stars (truncated toward zero unless ``truncate=False``) equal 5."""
    return reviews.agg(F.count_if(five_star_condition(truncate)).alias("n_review_5_star"))


def max_text_length(reviews: DataFrame) -> DataFrame:
    """One row: the longest text in Unicode code points (null when no text)."""
    return reviews.agg(F.max(F.length("text")).cast("bigint").alias("n_characters"))


def distinct_count(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """One row: number of distinct non-null values of ``key``."""
    return (reviews.where(F.col(key).isNotNull()).select(key).distinct()
            .agg(F.count(F.lit(1)).alias(name)))


def counts_by(reviews: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null ``key``."""
    return (reviews.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name)))


def _top_array(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """One row holding the ``k`` largest counts as (id, count) structs, in order.

    The limit runs as a per-partition top-k merged in one small task; only
    ``k`` rows per partition ever move.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(k)
    ordered = F.array_sort(F.collect_list(F.struct(
        (-F.col(count_col)).alias("neg"), F.col(key).alias("id"))))
    return top.agg(F.transform(ordered, lambda x: F.struct(
        x["id"].alias("id"), (-x["neg"]).alias("count"))).alias("top"))


def top_by_count(reviews: DataFrame, key: str, k: int = 20,
                 count_name: str = "review_count") -> DataFrame:
    """The ``k`` keys with most rows: count descending, key ascending; rank 1..k."""
    top = _top_array(counts_by(reviews, key, count_name), key, count_name, k)
    return (top.select(F.posexplode("top").alias("pos", "t"))
            .select(F.col("t.id").alias(key), F.col("t.count").alias(count_name),
                    (F.col("pos") + 1).cast("int").alias("rank")))


def review_profile(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The seven-field profile as one row.

    Three pruned scans: the scalar counts read stars, useful and text; the
    two per-key counts read one id column each and give both the distinct
    count and the top list.
    """
    scalars = reviews.agg(
        F.count_if(F.col("useful") > 0).alias("n_review_useful"),
        F.count_if(five_star_condition(True)).alias("n_review_5_star"),
        F.max(F.length("text")).cast("bigint").alias("n_characters"),
    )
    parts = [scalars]
    for key, n_name, top_name in (("user_id", "n_user", "top20_user"),
                                  ("business_id", "n_business", "top20_business")):
        counts = counts_by(reviews, key)
        n = counts.agg(F.count(F.lit(1)).alias(n_name))
        top = _top_array(counts, key, "count", k).select(
            F.coalesce("top", F.array().cast("array<struct<id:string,count:bigint>>"))
            .alias(top_name))
        parts += [n, top]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.select("n_review_useful", "n_review_5_star", "n_characters", "n_user",
                      "top20_user", "n_business", "top20_business")


def attach_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner match of reviews and business rows on business_id, with the state."""
    return (reviews.select("review_id", "user_id", "business_id", "stars", "useful", "text")
            .join(businesses.select("business_id", "state"), "business_id", "inner")
            .select("review_id", "user_id", "business_id", "stars", "useful", "text", "state"))


def _rank_states(per_state: DataFrame, state_col: str, extra: list[str]) -> DataFrame:
    # The window runs over the per-state aggregate, one row per state.
    order = Window.orderBy(F.desc(F.round("stars", RANK_TOLERANCE_DIGITS)), F.asc(state_col))
    return (per_state.withColumn("rank", F.row_number().over(order))
            .select(state_col, "stars", *extra, "rank"))


def _stars_per_business(reviews: DataFrame, truncate: bool) -> DataFrame:
    stars = truncate_toward_zero(F.col("stars")) if truncate else F.col("stars")
    return (reviews.where(F.col("stars").isNotNull() & F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.sum(stars).alias("star_sum"), F.count(F.lit(1)).alias("n")))


def stars_by_state(reviews: DataFrame, businesses: DataFrame, truncate: bool = True,
                   state_col: str = "state") -> DataFrame:
    """Per state: mean review stars over matched review rows and their number."""
    per_business = _stars_per_business(reviews, truncate)
    states = businesses.where(F.col(state_col).isNotNull()).select("business_id", state_col)
    return (per_business.join(states, "business_id")
            .groupBy(state_col)
            .agg((F.sum("star_sum") / F.sum("n")).alias("stars"),
                 F.sum("n").cast("bigint").alias("n_reviews")))


def avg_stars_by_state(reviews: DataFrame, businesses: DataFrame,
                       truncate: bool = True) -> DataFrame:
    """Mean stars per state as stored, ranked best first; ties by state."""
    return _rank_states(stars_by_state(reviews, businesses, truncate), "state", [])


def top_states(reviews: DataFrame, businesses: DataFrame, k: int = 5,
               truncate: bool = True) -> DataFrame:
    """The first ``k`` rows of the state ranking."""
    return avg_stars_by_state(reviews, businesses, truncate).where(F.col("rank") <= k)


def avg_stars_by_clean_state(clean_reviews: DataFrame, clean_businesses: DataFrame) -> DataFrame:
    """State ranking over loaded reviews and businesses, by cleaned state code."""
    per_state = stars_by_state(clean_reviews, clean_businesses, True, "state_code")
    return _rank_states(per_state, "state_code", ["n_reviews"])


def business_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed business: rows, distinct reviewers, mean stars, useful votes, dates."""
    return (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("avg_stars"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("bigint").alias("useful_total"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ))


def top_businesses_by_state(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the ``k`` businesses with most review rows.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per state in each
    partition before the shuffle (a partial window group limit).
    """
    counts = counts_by(reviews, "business_id", "n_reviews")
    states = (businesses.where(F.col("state").isNotNull())
              .select("business_id", "state").distinct())
    order = Window.partitionBy("state").orderBy(F.desc("n_reviews"), F.asc("business_id"))
    return (counts.join(states, "business_id")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("state", F.col("rank").cast("int").alias("rank"),
                    "business_id", "n_reviews"))


def review_quality_report(reviews: DataFrame, businesses: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Rows failing each of twelve data-quality checks; every check is listed."""
    s, text = F.col("stars"), F.col("text")
    row_checks = reviews.agg(
        F.count_if(s.isNull()).alias("null_stars"),
        F.count_if(s.isNotNull() & ((s < 1) | (s > 5))).alias("stars_out_of_range"),
        F.count_if(s.isNotNull() & (s != F.floor(s))).alias("fractional_stars"),
        F.count_if(F.col("useful").isNull()).alias("null_useful"),
        F.count_if(F.col("useful") < 0).alias("negative_useful"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(F.length(text) == 0).alias("empty_text"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
    )
    repeated_row = (reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("c"))
                    .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_row")))
    repeated_id = (reviews.where(F.col("review_id").isNotNull()).groupBy("review_id")
                   .agg(F.count(F.lit(1)).alias("c"))
                   .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_review_id")))
    unknown_business = (reviews.where(F.col("business_id").isNotNull()).select("business_id")
                        .join(businesses.select("business_id"), "business_id", "left_anti")
                        .agg(F.count(F.lit(1)).alias("unknown_business")))
    unknown_user = (reviews.where(F.col("user_id").isNotNull()).select("user_id")
                    .join(users.select("user_id"), "user_id", "left_anti")
                    .agg(F.count(F.lit(1)).alias("unknown_user")))
    wide = (row_checks.crossJoin(repeated_row).crossJoin(repeated_id)
            .crossJoin(unknown_business).crossJoin(unknown_user))
    checks = ["null_stars", "stars_out_of_range", "fractional_stars", "null_useful",
              "negative_useful", "null_text", "empty_text", "null_date", "repeated_row",
              "repeated_review_id", "unknown_business", "unknown_user"]
    stacked = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stacked}) AS (check, n_rows)")


def approx_distinct_users(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct non-null user_id values."""
    return reviews.agg(F.approx_count_distinct("user_id", rsd).alias("n_user_estimate"))


def approx_distinct_users_by_state(reviews: DataFrame, businesses: DataFrame,
                                   lg_config_k: int = 14) -> DataFrame:
    """Per state: distinct reviewers estimated from mergeable HLL sketches.

    Sketches are built per business (map-side combined), joined to the
    business table and unioned per state, so no state ever gathers its
    raw reviewer ids. Unioning a sketch twice changes nothing, so a business
    listed twice does not inflate the estimate.
    """
    sketches = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
                .groupBy("business_id")
                .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")))
    states = (businesses.where(F.col("state").isNotNull())
              .select("business_id", "state").distinct())
    return (sketches.join(states, "business_id").groupBy("state")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_user_estimate")))


def category_review_summary(clean_reviews: DataFrame, clean_businesses: DataFrame) -> DataFrame:
    """Per category label: businesses carrying it, their review rows and mean stars.

    Labels come from splitting ``categories`` on commas and trimming white
    space; empty labels are dropped. Reviews are counted per business first,
    so each label sums one row per business.
    """
    labels = (clean_businesses.where(F.col("categories").isNotNull())
              .select("business_id",
                      F.explode(F.split("categories", ",")).alias("raw"))
              .select("business_id", F.trim("raw").alias("category"))
              .where(F.col("category") != "").distinct())
    per_business = (clean_reviews.groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum")))
    return (labels.join(per_business, "business_id", "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
                 (F.sum("star_sum") / F.sum("n")).alias("avg_stars")))


def elite_member_activity(clean_reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per elite year: members holding it, their review rows and mean stars.

    Years come from splitting ``elite`` on commas and trimming; empty pieces
    are dropped. Member rows repeating a user_id are copies and count once.
    Reviews are counted per member first, so each year sums one row per member.
    """
    years = (users.where(F.col("user_id").isNotNull() & F.col("elite").isNotNull())
             .select("user_id", F.explode(F.split("elite", ",")).alias("raw"))
             .select("user_id", F.trim("raw").alias("elite_year"))
             .where(F.col("elite_year") != "").distinct())
    per_member = (clean_reviews.groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum")))
    return (years.join(per_member, "user_id", "left").groupBy("elite_year")
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
                 (F.sum("star_sum") / F.sum("n")).alias("avg_stars")))
