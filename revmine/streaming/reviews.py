"""Review statistics kept current over a stream of review files.

Each job is a Structured Streaming query with a checkpoint location, so a
restarted query resumes from its last committed batch. Results are written
with ``foreachBatch`` keyed by batch id: a batch that is replayed after a
failure overwrites its own output instead of adding to it, so no row is lost
or counted twice.

- The profile counts every row in one global aggregate; distinct members and
  businesses come from two streaming de-duplications feeding that aggregate.
- Per-state stars join the stream to the static business table and keep
  per-state sums in state; the small result is rewritten each batch.
- Daily counts per business keep no watermark, because rows of any age must
  still count toward their own day; each batch appends the (business, day)
  rows it changed, and the current table keeps the latest version per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revmine.functions.columns import truncate_toward_zero, utc_day
from revmine.sources import schemas
from revmine.sources.readers import detect_format


def review_stream(spark: SparkSession, source: str, file_pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream review files arriving in folder ``source`` under the declared schema."""
    reader = spark.readStream.schema(schemas.REVIEWS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fmt = detect_format(file_pattern or source)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(source)
    return reader.parquet(source)


def profile_counts(reviews: DataFrame) -> DataFrame:
    """Streaming profile: counts over all rows plus distinct members and businesses."""
    rows = reviews.select(
        F.lit("row").alias("kind"),
        F.when(F.col("useful") > 0, 1).otherwise(0).alias("useful_hit"),
        F.when(truncate_toward_zero(F.col("stars")) == 5.0, 1).otherwise(0).alias("five_hit"),
        F.length("text").cast("bigint").alias("n_chars"))
    empty = [F.lit(0).alias("useful_hit"), F.lit(0).alias("five_hit"),
             F.lit(None).cast("bigint").alias("n_chars")]
    users = (reviews.where(F.col("user_id").isNotNull()).select("user_id")
             .dropDuplicates(["user_id"]).select(F.lit("user").alias("kind"), *empty))
    businesses = (reviews.where(F.col("business_id").isNotNull()).select("business_id")
                  .dropDuplicates(["business_id"]).select(F.lit("business").alias("kind"), *empty))
    return (rows.unionByName(users).unionByName(businesses).groupBy().agg(
        F.sum("useful_hit").cast("bigint").alias("n_review_useful"),
        F.sum("five_hit").cast("bigint").alias("n_review_5_star"),
        F.max("n_chars").alias("n_characters"),
        F.count_if(F.col("kind") == "user").alias("n_user"),
        F.count_if(F.col("kind") == "business").alias("n_business")))


def state_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Streaming per-state sums of truncated stars over reviews matched to businesses."""
    states = businesses.where(F.col("state").isNotNull()).select("business_id", "state")
    return (reviews.where(F.col("stars").isNotNull()).select("business_id", "stars")
            .join(states, "business_id")
            .groupBy("state")
            .agg(F.sum(truncate_toward_zero(F.col("stars"))).alias("star_sum"),
                 F.count(F.lit(1)).alias("n_reviews")))


def daily_business_reviews(reviews: DataFrame) -> DataFrame:
    """Streaming counts and star sums per (business, UTC day); no watermark."""
    return (reviews.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("business_id", utc_day(F.col("date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("star_sum"),
                 F.count("stars").alias("n_stars")))


def _overwrite_snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{path}/batch_id={batch_id}")
    return write


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_review_profile(reviews: DataFrame, output: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    writer = (profile_counts(reviews).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_snapshot(output)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_state_stars(reviews: DataFrame, businesses: DataFrame, output: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    writer = (state_stars(reviews, businesses).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_snapshot(output)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_daily_business_reviews(reviews: DataFrame, output: str, checkpoint: str,
                                 available_now: bool = False) -> StreamingQuery:
    writer = (daily_business_reviews(reviews).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(output)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    snapshots = spark.read.parquet(output)
    last = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(last, "batch_id").drop("batch_id")


def read_review_profile(spark: SparkSession, output: str) -> DataFrame:
    """The profile after the last committed batch."""
    return _latest_snapshot(spark, output).select(
        "n_review_useful", "n_review_5_star", "n_characters", "n_user", "n_business")


def read_state_stars(spark: SparkSession, output: str) -> DataFrame:
    """Per-state mean truncated stars after the last committed batch."""
    return _latest_snapshot(spark, output).select(
        "state", (F.col("star_sum") / F.col("n_reviews")).alias("stars"),
        F.col("n_reviews").cast("bigint").alias("n_reviews"))


def read_daily_business_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Latest version of every (business, day) row."""
    changes = spark.read.parquet(output)
    latest = changes.groupBy("business_id", "day").agg(
        F.max_by(F.struct("n_reviews", "star_sum", "n_stars"), "batch_id").alias("v"))
    return latest.select("business_id", "day", F.col("v.n_reviews").alias("n_reviews"),
                         (F.col("v.star_sum") / F.col("v.n_stars")).alias("avg_stars"))
