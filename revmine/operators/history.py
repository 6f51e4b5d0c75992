"""Reviews in time: what came before each, what happened close together, totals by period.

Time is cut into periods, so that a business with a large share of all reviews is spread over many
tasks. Where a result needs what lies outside a row's period, only totals or neighbouring periods are
brought in, never a business's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import utc_day

DAY_MICROS = 86_400_000_000
NONE = "(none)"


def totals_before(rows: DataFrame, key: str, time: str, value: str, period_days: int = 30) -> DataFrame:
    """For every ``key`` and ``time``: ``n_before`` rows with a strictly earlier time and their ``sum_before``.

    Rows are summed per instant first. Instants are then added up in order within their period, and
    the totals of all earlier periods are carried in. Null keys, times and values are left out.
    """
    period = F.floor(F.unix_micros(time) / F.lit(period_days * DAY_MICROS))
    instants = (rows.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
                .groupBy(key, time).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).withColumn("period", period))

    def earlier(column: str, order: str, *by: str) -> Column:
        before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    periods = instants.groupBy(key, "period").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    carried = periods.select(key, "period", earlier("n", "period", key).alias("n_carried"), earlier("s", "period", key).alias("s_carried"))
    within = instants.select(key, time, "period", earlier("n", time, key, "period").alias("n_in"), earlier("s", time, key, "period").alias("s_in"))
    return within.join(carried, [key, "period"]).select(
        key, time, (F.col("n_in") + F.col("n_carried")).alias("n_before"), (F.col("s_in") + F.col("s_carried")).cast("double").alias("sum_before"))


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Each review with the number and mean of its business's ratings at earlier instants."""
    before = totals_before(reviews, "business_id", "date", "stars")
    return (reviews.select("review_id", "business_id", "date", "stars").join(before, ["business_id", "date"])
            .select("review_id", "business_id", "date", "stars", "n_before",
                    F.when(F.col("n_before") > 0, F.col("sum_before") / F.col("n_before")).alias("avg_before")))


def recent_ratings(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per business and day with reviews: their number and mean over the last ``days`` days, and the mean so far.

    Windows slide over one row per day, whatever the number of reviews.
    """
    daily = (reviews.groupBy("business_id", utc_day(F.col("date")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")).withColumn("number", F.unix_date("day")))
    order = Window.partitionBy("business_id").orderBy("number")
    recent, all_days = order.rangeBetween(-(days - 1), 0), order.rangeBetween(Window.unboundedPreceding, 0)
    return daily.select("business_id", "day", F.sum("n").over(recent).alias("n_recent"),
                        (F.sum("s").over(recent) / F.sum("n").over(recent)).alias("avg_recent"),
                        (F.sum("s").over(all_days) / F.sum("n").over(all_days)).alias("avg_so_far"))


def pairs_close_in_time(rows: DataFrame, key: str, member: str, time: str, most_micros: int = DAY_MICROS) -> DataFrame:
    """Distinct (``key``, ``id_1``, ``id_2``), id_1 < id_2: members with rows of one key at most ``most_micros`` apart.

    Time is cut into buckets of that length, so partners are in the same or in the next bucket: every
    row meets those two only. Null keys, members and times have no partner.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(member).isNotNull() & F.col(time).isNotNull())
    placed = known.select(key, F.col(member).alias("id"), F.unix_micros(time).alias("at")).distinct() \
        .withColumn("bucket", F.floor(F.col("at") / F.lit(most_micros)))
    first = placed.select(key, "bucket", F.col("id").alias("a"), F.col("at").alias("a_at"))
    # a row is looked up from its own bucket and from the one before
    second = placed.select(key, F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"), F.col("id").alias("b"),
                           F.col("at").alias("b_at"), F.col("bucket").alias("b_bucket"))
    near = F.abs(F.col("b_at") - F.col("a_at")) <= most_micros
    once = (F.col("b_bucket") > F.col("bucket")) | (F.col("a") < F.col("b"))
    return (first.join(second, [key, "bucket"]).where(near & once & (F.col("a") != F.col("b")))
            .select(key, F.least("a", "b").alias("id_1"), F.greatest("a", "b").alias("id_2")).distinct())


def coordinated_reviewers(reviews: DataFrame) -> DataFrame:
    """Pairs of members who reviewed the same businesses within a day of each other, and how many."""
    return (pairs_close_in_time(reviews, "business_id", "user_id", "date")
            .groupBy(F.col("id_1").alias("user_id_1"), F.col("id_2").alias("user_id_2")).agg(F.count(F.lit(1)).alias("n_businesses")))


def reconcile_ratings(review_ratings: DataFrame, training_ratings: DataFrame) -> DataFrame:
    """Every pair that either table rates, with both ratings and how they compare.

    Both have one row per (user_id, business_id) with ``stars``.
    """
    left, right = (r.select("user_id", "business_id", F.col("stars").alias(name))
                   for r, name in ((review_ratings, "review_stars"), (training_ratings, "training_stars")))
    status = (F.when(F.col("training_stars").isNull(), "only_reviews").when(F.col("review_stars").isNull(), "only_training")
              .when(F.abs(F.col("review_stars") - F.col("training_stars")) <= 1e-9, "same").otherwise("changed"))
    return left.join(right, ["user_id", "business_id"], "full").withColumn("status", status)


def labels(categories: Column) -> Column:
    """Distinct labels of a comma-separated list, without surrounding spaces and tabs or empty ones."""
    trimmed = F.transform(F.split(categories, ","), lambda c: F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda c: c != ""))


def review_cube(reviews: DataFrame, businesses: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Reviews, mean stars and estimated reviewers for every choice of state, category and month; null means all.

    Reviews are summed per business and month, reviewers as a sketch; only those sums are repeated for
    the combinations. Businesses without a state or a label count under ``(none)``. A review counts once
    where categories aren't told apart.
    """
    month = F.trunc(utc_day(F.col("date")), "month")
    sums = reviews.groupBy("business_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.hll_sketch_agg("user_id", sketch_bits).alias("members"))
    found = labels(F.col("categories"))
    places = businesses.select("business_id", F.coalesce("state_code", F.lit(NONE)).alias("state"),
                               F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(NONE))).alias("labels"))
    # the label null stands for all, so that a business with several labels counts once there
    each = sums.join(places, "business_id").select(
        "state", "month", "n", "s", "members", F.explode(F.concat(F.array(F.lit(None).cast("string")), "labels")).alias("category"))
    merged = each.groupBy("state", "category", "month").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.hll_union_agg("members").alias("members"))
    total = [F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars"), F.hll_sketch_estimate(F.hll_union_agg("members")).alias("n_members")]
    return (merged.withColumnRenamed("category", "label").groupingSets([["label", "state", "month"], ["label", "state"], ["label", "month"], ["label"]], "label", "state", "month")
            .agg(*total).select("state", F.col("label").alias("category"), "month", "n_reviews", "avg_stars", "n_members"))
