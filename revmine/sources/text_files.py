"""Visits and ratings from CSV text files of any origin.

Fields are taken by position. Every file begins with a header, whose names don't matter and which may
recur inside the file. Each line is a record of its own; quoted fields are understood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.sources.loaders import is_header_row


def lines_without_headers(spark: SparkSession, path: str) -> DataFrame:
    """``value`` and ``is_header`` of every line in all files below ``path``.

    A header is a line that equals the first one of its own file. First lines are found where a file's
    first block is read: one row per file.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")))
    first = (lines.where("start = 0").withColumn("place", F.monotonically_increasing_id())
             .groupBy("file").agg(F.min_by("value", "place").alias("header")))
    return lines.join(first, "file").select("value", (F.col("value") == F.col("header")).alias("is_header"))


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """``user_id``, ``business_id``, ``stars`` and ``kind`` (header, incomplete or rating) of every line.

    Ids stay as they are. A line lacking an id, or whose third field is no finite number, is incomplete.
    """
    fields = F.from_csv("value", "user_id string, business_id string, stars string")
    stars = F.expr("try_cast(trim(fields.stars) as double)")
    rows = lines_without_headers(spark, path).withColumn("fields", fields).select(
        "is_header", "fields.user_id", "fields.business_id", stars.alias("stars"))
    whole = (F.coalesce(F.col("user_id") != "", F.lit(False)) & F.coalesce(F.col("business_id") != "", F.lit(False))
             & F.col("stars").isNotNull() & ~F.isnan("stars") & (F.abs("stars") != float("inf")))
    kind = F.when(F.col("is_header"), "header").when(whole, "rating").otherwise("incomplete")
    return rows.select("user_id", "business_id", "stars", kind.alias("kind"))


def read_visit_lines(spark: SparkSession, path: str) -> DataFrame:
    """``user_id``, ``business_id`` and ``kind`` (header, incomplete or visit) of every line below ``path``.

    The first two fields count, so rating files will do as well. A line that lacks one is incomplete; a
    header is a line that names both columns, wherever it stands.
    """
    fields = F.from_csv("value", "user_id string, business_id string")
    rows = (spark.read.option("recursiveFileLookup", True).text(path).withColumn("fields", fields)
            .select(*[F.nullif(F.col(f"fields.{c}"), F.lit("")).alias(c) for c in ("user_id", "business_id")]))
    kind = (F.when(F.col("user_id").isNull() | F.col("business_id").isNull(), "incomplete")
            .when(is_header_row(), "header").otherwise("visit"))
    return rows.withColumn("kind", kind)


def import_visits(spark: SparkSession, path: str, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the visits in all files below ``path``; returns them and the number of lines of each kind."""
    return _import(read_visit_lines(spark, path), ("header", "incomplete", "visit"), out_path)


def import_ratings(spark: SparkSession, path: str, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the ratings in all files below ``path``; returns them and the number of lines of each kind."""
    return _import(read_rating_lines(spark, path), ("header", "incomplete", "rating"), out_path)


def _import(rows: DataFrame, kinds: tuple[str, ...], out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the lines of the last of ``kinds`` and count those of each."""
    counts = dict.fromkeys(kinds, 0) | {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    rows.where(F.col("kind") == kinds[-1]).drop("kind").write.mode("overwrite").parquet(out_path)
    return rows.sparkSession.read.parquet(out_path), counts
