"""Schema-declared readers for Parquet, JSON lines and CSV exports.

The format follows the path's suffix unless given. JSON lines fail on an
unparseable record; CSV is read by position under the declared schema, so a
file's own header names, extra fields and short lines do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmine.sources import schemas


def detect_format(path: str) -> str:
    lowered = path.lower().rstrip("/")
    if lowered.endswith((".json", ".jsonl", ".ndjson")):
        return "json"
    if lowered.endswith(".csv"):
        return "csv"
    return "parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str | None = None, header: bool = True) -> DataFrame:
    """Read one export under a declared schema."""
    fmt = fmt or detect_format(path)
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return _read_csv(spark, path, schema, header)
    return reader.parquet(path)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Fields by position: missing ones are null, further ones are ignored.

    A header repeated inside the file is dropped where a column isn't text; any other value
    that its type can't hold fails the read.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = spark.read.schema(text).option("header", header).option("enforceSchema", True).csv(path)
    for field in schema:
        if field.dataType != T.StringType():
            rows = rows.where(~F.col(field.name).eqNullSafe(F.lit(field.name)))
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return read_table(spark, table_path(data_dir, name), schemas.BY_TABLE[name])


def read_reviews(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.REVIEWS, fmt)


def read_businesses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.BUSINESSES, fmt)


def read_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.USERS, fmt)


def read_interactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.INTERACTIONS, fmt)


def read_ratings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.RATINGS, fmt)
