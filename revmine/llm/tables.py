"""Small shared pieces: fixed-size corpus tables, graph components, input columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.session import materialize


def documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that extra columns can't clash."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def fixed_table(rows: DataFrame, size: int) -> np.ndarray:
    """Bring (slot, value) rows, one per slot at most, to the driver as an array.

    ``size`` bounds the array whatever the input's size.
    """
    table = np.zeros(size, dtype=np.int64)
    got = rows.toArrow()
    table[got.column(0).to_numpy()] = got.column(1).to_numpy()
    return table


FILTER_BITS = 24


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """One-hash Bloom filter of a long column, always ``2 ** FILTER_BITS`` bits.

    With many keys it lets more others through, but never loses one.
    """
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (keys.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")))
    return fixed_table(bits, 1 << (FILTER_BITS - 6))


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a :func:`key_filter` may hold."""
    slot = keys & ((1 << FILTER_BITS) - 1)
    return ((bits[slot >> 6] >> (slot & 63)) & 1).astype(bool)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) long pairs: one (node, root) row per node, root being the
    component's smallest node.

    Every round takes the smallest label among a node and its neighbours, then that label's own
    label, so long chains shrink quickly. Each round is written to the shared folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy(F.col("a").alias("near_node")).agg(F.min("root").alias("near_root")))
        lower = (labels.join(near, labels["node"] == near["near_node"])
                 .select("node", F.col("root").alias("old"), F.least("root", "near_root").alias("root")))
        jump = labels.select(F.col("node").alias("jump_node"), F.col("root").alias("jump_root"))
        moved = materialize(lower.join(jump, lower["root"] == jump["jump_node"])
                            .select("node", "old", F.least("root", "jump_root").alias("root")), "labels")
        labels = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return labels
