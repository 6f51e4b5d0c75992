"""Dense, reversible integer codes for string ids, computed without a global sort task.

Distinct ids are range-partitioned and sorted within partitions; each row's
position inside its partition comes from ``monotonically_increasing_id`` and
is written out together with the id, which fixes it. Per-partition counts
(one row per partition) give each partition's starting offset, broadcast back
with a size bound equal to the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import materialize

_POSITION_BITS = 33


def dense_index(ids: DataFrame, col: str, start: int = 1, code_col: str = "code",
                num_partitions: int | None = None, order_first: str | None = None) -> DataFrame:
    """Number the distinct non-null values of ``col`` start, start+1, ... in binary order.

    With ``order_first``, rows are ordered by that column first, then by ``col``;
    it is carried into the result.
    """
    keys = ([order_first] if order_first else []) + [col]
    distinct = ids.where(F.col(col).isNotNull()).select(*keys).distinct()
    n = num_partitions or int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()),
                         "dense-index")
    part = F.shiftright("_mid", _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition; the window and the broadcast are bounded by it.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(*keys, (F.col("_offset") + position + F.lit(start)).cast("bigint")
                    .alias(code_col)))


def encode_ids(train: DataFrame, queries: DataFrame, col: str) -> DataFrame:
    """Zero-based codes: training ids first in binary order, query-only ids after.

    One numbering pass ordered by (query-only flag, id). Returns
    (col, code int, in_train).
    """
    train_ids = train.where(F.col(col).isNotNull()).select(col).distinct()
    query_only = (queries.where(F.col(col).isNotNull()).select(col).distinct()
                  .join(train_ids, col, "left_anti"))
    flagged = (train_ids.withColumn("_query_only", F.lit(0))
               .unionByName(query_only.withColumn("_query_only", F.lit(1))))
    coded = dense_index(flagged, col, start=0, order_first="_query_only")
    return coded.select(col, F.col("code").cast("int").alias("code"),
                        (F.col("_query_only") == 0).alias("in_train"))


def decode_ids(coded: DataFrame, codes: DataFrame, col: str, code_col: str) -> DataFrame:
    """Replace ``code_col`` in ``coded`` by the original id in ``col``."""
    return coded.join(codes.select(col, F.col("code").alias(code_col)), code_col).drop(code_col)
