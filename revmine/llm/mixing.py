"""Mix sources to target weights by Poisson replication.

A source's repetition rate is the number of rows it should have over those it has.
Each document is repeated as often as a Poisson distribution with that mean says,
inverted at a number hashed from the seed and the document, so that every run and
every partitioning draws the same counts. Copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import documents
from revmine.session import materialize

SOFTENING = 0.5


def poisson_steps(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... repeats, up to where they reach 1."""
    if not rate > 0:
        return []
    most = int(rate + 12 * math.sqrt(rate) + 30)
    logs = np.concatenate(([0.0], np.cumsum(np.log(rate / np.arange(1, most + 1)))))
    return np.cumsum(np.exp(logs - rate)).tolist()


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(steps=[poisson_steps(r) for r in frame["rate"]])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, rows: int | None = None,
                 softening: float = SOFTENING) -> DataFrame:
    """Repetition rate of each source.

    ``weights`` gives targets by source (missing: 0); without it a source weighs its row
    count to the power ``softening``, which lifts small sources. ``rows`` is the expected size
    of the mixture, by default that of the input. Null is a source of its own.
    """
    counts = docs.groupBy(F.col("source").alias("mix_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(softening)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = counts.join(given, F.col("mix_source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    target = F.lit(rows) if rows is not None else F.col("all_n")
    return weighted.join(F.broadcast(total)).select(
        "mix_source", F.coalesce(F.expr("try_divide(weight, all_weight)") * target / F.col("n"), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, rows: int | None = None,
                softening: float = SOFTENING, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in random order.

    All columns stay; ``copy`` numbers a document's repeats from 1 (a column of that name is
    replaced). Rows with equal doc_id draw equal counts; each row without one draws for itself, by its
    place in the table. An empty table gives an empty result.
    """
    plain = docs.drop("copy")
    rates = materialize(source_rates(docs, weights, rows, softening).mapInPandas(
        _steps, "mix_source string, rate double, steps array<double>").select(
        F.col("mix_source").alias("__source"), F.col("steps").alias("__steps")), "rates")  # its size decides how it is joined
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "__place"), 11) / F.lit(float(1 << 53)))
    repeats = F.size(F.filter("__steps", lambda step: step <= F.col("__draw")))
    copies = (plain.withColumn("__place", place).withColumn("__draw", draw)
              .join(rates, plain["source"].eqNullSafe(F.col("__source")))
              .withColumn("__repeats", repeats).where("__repeats > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__repeats"))))
              .select(*plain.columns, "copy", "__place"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "__place", "copy")
    return (copies.withColumn("__order", order).repartition("__order")
            .sortWithinPartitions("__order").drop("__order", "__place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, in random order."""
    return mix_sources(documents(spark, data_dir))
