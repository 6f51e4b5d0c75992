"""Every version of each review with its time in force, kept up to date as rows and edits arrive.

Each version is state of its own under its review and date, so a batch costs what its own rows hold,
however long the table has become. Versions may arrive in any order: the time to which one is in force
is the start of the next one when the table is read. Each batch writes the versions that have new rows;
the greatest row of a version counts. State is never dropped, as a review can be edited at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revmine.sources.loaders import split_reviews
from revmine.streaming.reviews import _append_changes

CHANGE = ("review_id string, valid_from long, "
          "version struct<has_text: boolean, text: string, user_id: string, business_id: string, stars: double>")


def changed_versions(reviews: DataFrame) -> DataFrame:
    """Streaming: the versions for which each batch of raw reviews has new rows.

    Rows that loading would reject are left out. Of rows equal in review_id and date, the one with
    the greatest text (null lowest), then member, business and stars gives the version.
    """
    valid, _ = split_reviews(reviews)
    version = F.struct(F.col("text").isNotNull().alias("has_text"), "text", "user_id", "business_id", "stars")
    rows = valid.select("review_id", F.unix_micros("date").alias("valid_from"), version.alias("version"))
    new = rows.withColumn("row", F.xxhash64("version")).dropDuplicates(["review_id", "valid_from", "row"])
    return new.groupBy("review_id", "valid_from").agg(F.max("version").alias("version"))


def start_review_versions(reviews: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    writer = (changed_versions(reviews).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(output)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_review_versions(spark: SparkSession, output: str) -> DataFrame:
    """All versions after the last batch: valid_from is included, valid_to is not, null means still in force."""
    changes = spark.read.schema(f"{CHANGE}, batch_id int").parquet(output).repartition("review_id")
    latest = changes.groupBy("review_id", "valid_from").agg(F.max_by("version", "batch_id").alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("review_id").orderBy("valid_from"))
    return latest.select("review_id", "v.user_id", "v.business_id", "v.stars", "v.text",
                         F.timestamp_micros("valid_from").alias("valid_from"), F.timestamp_micros(following).alias("valid_to"))


def reviews_as_of(versions: DataFrame, when: str) -> DataFrame:
    """The reviews as they stood at the time ``when``."""
    at = F.lit(when).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
