"""Bouts of activity: each member's runs of reviews without a long gap, kept up to date as reviews arrive.

The watermark is the latest date of all earlier batches less an allowed delay. A batch's rows are
merged with the open bouts that the last batch left. Bouts that no row newer than the watermark can
reach any more are closed and leave the open ones; rows older than the watermark go to a side table.
The final result adds them back, so that it equals that over the whole table however late rows come.

Every batch writes its own folders, named by its number, and reads those of the one before. A batch that
is repeated after a failure overwrites what it wrote, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

GAP_HOURS = 168
DELAY_HOURS = 24
BOUT = "user_id string, first_date timestamp, last_date timestamp, review_ids array<string>"


def _hours(n: int) -> F.Column:
    return F.make_dt_interval(hours=F.lit(n))


def as_bouts(reviews: DataFrame) -> DataFrame:
    """One bout for every member and date."""
    return (reviews.where("user_id is not null and date is not null").groupBy("user_id", "date").agg(F.collect_set("review_id").alias("review_ids"))
            .select("user_id", F.col("date").alias("first_date"), F.col("date").alias("last_date"), "review_ids"))


def merge_bouts(bouts: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join bouts of a member that lie less than ``gap_hours`` apart."""
    order = Window.partitionBy("user_id").orderBy("first_date", "last_date")
    reached = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_date") < reached + _hours(gap_hours), 0).otherwise(1)
    numbered = bouts.withColumn("starts", starts).withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("user_id", "number").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.array_distinct(F.flatten(F.collect_list("review_ids"))).alias("review_ids")).drop("number"))


def _update(output: str, gap_hours: int, delay_hours: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place = lambda kind, number=batch_id: f"{output}/{kind}/batch_id={number}"
        rows = batch.select("user_id", "review_id", "date").where("user_id is not null and date is not null").persist()
        if batch_id:
            seen = spark.read.parquet(place("seen", batch_id - 1)).first()["latest"]
            open_bouts = spark.read.schema(BOUT).parquet(place("open", batch_id - 1))
        else:
            seen, open_bouts = None, spark.createDataFrame([], BOUT)
        late = F.coalesce(F.col("date") < F.lit(seen).cast("timestamp") - _hours(delay_hours), F.lit(False))
        rows.where(late).write.mode("overwrite").parquet(place("late"))
        latest = rows.agg(F.greatest(F.max("date"), F.lit(seen).cast("timestamp")).alias("latest"))
        latest.write.mode("overwrite").parquet(place("seen"))
        latest = spark.read.parquet(place("seen"))
        merged = merge_bouts(open_bouts.unionByName(as_bouts(rows.where(~late))), gap_hours).join(F.broadcast(latest))
        over = F.col("last_date") + _hours(gap_hours) <= F.col("latest") - _hours(delay_hours)
        (merged.withColumn("state", F.when(over, "closed").otherwise("open")).drop("latest")
         .write.mode("overwrite").partitionBy("state").parquet(place("bouts")))
        found = spark.read.schema(f"{BOUT}, state string").parquet(place("bouts"))
        for state in ("closed", "open"):
            found.where(F.col("state") == state).drop("state").write.mode("overwrite").parquet(place(state))
        rows.unpersist()
    return write


def start_review_bouts(reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                       gap_hours: int = GAP_HOURS, delay_hours: int = DELAY_HOURS) -> StreamingQuery:
    writer = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_update(output, gap_hours, delay_hours))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_late_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Rows that came after the watermark had passed them."""
    return spark.read.schema("user_id string, review_id string, date timestamp, batch_id int").parquet(f"{output}/late")


def read_review_bouts(spark: SparkSession, output: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """All bouts after the last batch, late rows included: user_id, first_date, last_date, n_reviews."""
    kept = spark.read.schema(f"{BOUT}, batch_id int").parquet(f"{output}/open")
    last = spark.read.parquet(f"{output}/seen").agg(F.max("batch_id").alias("batch_id"))
    bouts = (kept.join(last, "batch_id").drop("batch_id")
             .unionByName(spark.read.schema(f"{BOUT}, batch_id int").parquet(f"{output}/closed").drop("batch_id"))
             .unionByName(as_bouts(read_late_reviews(spark, output))))
    return merge_bouts(bouts, gap_hours).select("user_id", "first_date", "last_date", F.size("review_ids").cast("long").alias("n_reviews"))
