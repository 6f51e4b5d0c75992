"""Load steps: validate, deduplicate and type the raw exports.

Reviews are compared only where a ``review_id`` repeats, which a count of the ids
finds; all other rows pass through, and a query that needs no text moves none of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful",
                  "funny", "cool", "text", "date"]
BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "is_open",
                    "categories"]


def review_rejection_reason(df: DataFrame) -> Column:
    """Why a review row fails validation, or null when it is valid."""
    return (F.when(F.col("review_id").isNull(), F.lit("null_review_id"))
            .when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("business_id").isNull(), F.lit("null_business_id"))
            .when(F.col("date").isNull(), F.lit("null_date"))
            .when(F.col("stars").isNull(), F.lit("null_stars"))
            .when((F.col("stars") < 1) | (F.col("stars") > 5) | F.isnan("stars"),
                  F.lit("stars_out_of_range")))


def split_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reviews into valid rows and a quarantine with a ``reason``."""
    flagged = raw.select(*REVIEW_COLUMNS).withColumn("reason", review_rejection_reason(raw))
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = flagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def current_reviews(valid: DataFrame) -> DataFrame:
    """One row per review_id: the latest date, then the greatest text (null lowest).

    Rows still tied are settled by the remaining columns in table order,
    greatest first with null lowest, so loading is deterministic.
    """
    repeated = (valid.groupBy("review_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("review_id"))
    rest = [c for c in REVIEW_COLUMNS if c not in ("review_id", "date", "text")]
    latest = F.max(F.struct("date", "text", *rest)).alias("v")
    chosen = (valid.join(repeated, "review_id", "left_semi").groupBy("review_id").agg(latest)
              .select("review_id", *[F.col(f"v.{c}").alias(c) for c in REVIEW_COLUMNS[1:]]))
    return valid.join(repeated, "review_id", "left_anti").select(*REVIEW_COLUMNS).unionByName(chosen)


def load_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned reviews (one current version per review) and the quarantine."""
    valid, quarantine = split_reviews(raw)
    return current_reviews(valid), quarantine


def clean_state(c: Column) -> Column:
    """State code without surrounding white space, upper-cased; blank gives null."""
    trimmed = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def load_businesses(raw: DataFrame) -> DataFrame:
    """One row per business: the largest review_count, then stars, then is_open.

    Rows still tied are settled by the remaining columns in table order,
    greatest first with null lowest.
    """
    rest = [c for c in BUSINESS_COLUMNS
            if c not in ("business_id", "review_count", "stars", "is_open")]
    best = F.max(F.struct("review_count", "stars", "is_open", *rest)).alias("v")
    deduped = (raw.where(F.col("business_id").isNotNull())
               .groupBy("business_id").agg(best)
               .select("business_id", *[F.col(f"v.{c}").alias(c) for c in BUSINESS_COLUMNS[1:]]))
    cols = BUSINESS_COLUMNS[:5] + ["state_code"] + BUSINESS_COLUMNS[5:]
    return deduped.withColumn("state_code", clean_state(F.col("state"))).select(*cols)


def is_header_row(user_col: str = "user_id", business_col: str = "business_id") -> Column:
    return (F.col(user_col) == F.lit("user_id")) & (F.col(business_col) == F.lit("business_id"))


def load_interactions(raw: DataFrame) -> DataFrame:
    """Visit rows without stray headers or missing ids; repeats kept."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .where(~is_header_row())
            .select("user_id", "business_id"))


def interaction_load_counts(raw: DataFrame) -> DataFrame:
    """One row: rows read, stray header rows, incomplete rows and rows kept."""
    header = F.coalesce(is_header_row(), F.lit(False))
    incomplete = F.col("user_id").isNull() | F.col("business_id").isNull()
    return raw.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(header).alias("n_header"),
        F.count_if(incomplete).alias("n_incomplete"),
        F.count_if(~header & ~incomplete).alias("n_kept"),
    )


def load_rating_train(raw: DataFrame) -> DataFrame:
    """One rating per (user, business): the mean of its non-null stars."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                      & F.col("stars").isNotNull())
            .groupBy("user_id", "business_id")
            .agg(F.avg("stars").alias("stars"), F.count(F.lit(1)).alias("n_ratings")))
