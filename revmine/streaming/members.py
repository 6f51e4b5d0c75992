"""New members' first reviews: members and reviews arrive as two streams and meet within a span of time.

Either side waits in state for the other, so it doesn't matter which comes first. Without a ``delay``
all state stays and rows count however late they are. With one, both sides carry a watermark: state that
no row within the delay can reach any more is dropped, and rows that come later than that don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revmine.sources import schemas
from revmine.streaming.reviews import _append_changes

WITHIN_HOURS = 720


def member_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream member files in Parquet arriving under ``source``."""
    return spark.readStream.schema(schemas.USERS).parquet(source)


def early_reviews(members: DataFrame, reviews: DataFrame, within_hours: int = WITHIN_HOURS, delay: str | None = None) -> DataFrame:
    """Streaming: reviews dated from their member's joining to ``within_hours`` later, both included."""
    joined = members.select("user_id", "member_since").where("member_since is not null")
    written = reviews.select(F.col("user_id").alias("writer"), "review_id", "date").where("date is not null")
    if delay:
        joined, written = joined.withWatermark("member_since", delay), written.withWatermark("date", delay)
    return joined.join(written, F.expr(
        f"user_id = writer and date >= member_since and date <= member_since + interval {int(within_hours)} hours")).drop("writer")


def start_new_member_reviews(members: DataFrame, reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                             within_hours: int = WITHIN_HOURS, delay: str | None = None) -> StreamingQuery:
    writer = (early_reviews(members, reviews, within_hours, delay).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(_append_changes(output)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_new_member_reviews(spark: SparkSession, output: str) -> DataFrame:
    """One row per member with an early review; repeated member and review rows count once."""
    found = spark.read.schema("user_id string, member_since timestamp, review_id string, date timestamp").parquet(output)
    return found.groupBy("user_id").agg(F.min("member_since").alias("member_since"), F.min("date").alias("first_review"),
                                        F.count_distinct("review_id").alias("n_reviews"))
