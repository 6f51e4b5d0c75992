"""Text quality by nearest-neighbour voting in a latent-semantic space.

A bounded sample of labelled texts is embedded and sent to all tasks. Every text is compared
with all of them by exact cosine products, block by block, and its nearest neighbours' labels
vote, weighted by similarity.

Features are the shapes of three neighbouring characters (letters by case, digits, white space,
other characters as they are) and how often a word repeats the one before it. They
don't depend on a language's words. A latent-semantic projection of the sample turns them into
short vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.language import held_out
from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import mix, slices, text_bytes, word_hashes

SAMPLE = 4_000
DIMENSIONS = 1_024
LATENT = 48
NEIGHBOURS = 15
BLOCK_ROWS = 512

_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[97:123] = _SHAPES[128:] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of feature shares (all zero for an empty text)."""
    data, offsets = text_bytes(column)
    shape, texts = _SHAPES[data], len(offsets) - 1
    codes = shape[:-2] | shape[1:-1] << np.uint32(8) | shape[2:] << np.uint32(16) if len(shape) > 2 else shape[:0]
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    inside = owner[:len(codes)] == owner[2:] if len(codes) else np.zeros(0, bool)
    slot = (mix(codes[inside].astype(np.uint64) + np.uint64(1)) % np.uint64(DIMENSIONS - 2)).astype(np.int64)
    counts = np.bincount(owner[:len(codes)][inside] * DIMENSIONS + slot, minlength=texts * DIMENSIONS)
    table = counts.reshape(texts, DIMENSIONS).astype(np.float32)
    hashes, _, bounds = word_hashes(data, offsets)
    same = np.concatenate(([0], np.cumsum(np.concatenate(([False], hashes[1:] == hashes[:-1])))))
    words = np.diff(bounds)
    repeated = np.maximum(same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])], 0) if len(hashes) else words * 0
    table /= np.maximum(table.sum(axis=1, keepdims=True), 1)
    table[:, -2] = repeated / np.maximum(words, 1)
    table[:, -1] = (words > 0) - table[:, -2]
    return np.sqrt(table)


@dataclass
class Voters:
    """Labelled vectors with the projection that made them."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, table: np.ndarray) -> np.ndarray:
        latent = (table - self.centre) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, table: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours' similarity-weighted votes."""
        if not len(self.labels):
            return np.full(len(table), 0.5)
        out, near = np.zeros(len(table)), min(NEIGHBOURS, len(self.labels))
        for lo in range(0, len(table), BLOCK_ROWS):
            cosine = self.embed(table[lo:lo + BLOCK_ROWS]) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 1e-6) ** 4
            out[lo:lo + BLOCK_ROWS] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def train_voters(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Embed up to ``sample`` labelled texts, chosen by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); rows with nulls are skipped.
    """
    chosen = labels.select("doc_id", "label").where("doc_id is not null and label is not null").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas().drop_duplicates("doc_id").set_index("doc_id")["label"]
    known = id_and_text(docs).where(F.col("doc_id").isin([int(i) for i in chosen.index]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            table = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(table), pa.list_(pa.float32()))], ["doc_id", "features"])

    got = known.mapInArrow(run, "doc_id long, features array<float>").toPandas().sort_values("doc_id")
    if got.empty:
        none = np.zeros((0, DIMENSIONS), np.float32)
        return Voters(none[:1].sum(axis=0), none.T[:, :0], none[:, :0], np.zeros(0))
    table = np.stack(got["features"].to_numpy())
    centre = table.mean(axis=0)
    _, directions = np.linalg.eigh((table - centre).T @ (table - centre))
    voters = Voters(centre, directions[:, ::-1][:, :LATENT].astype(np.float32), np.zeros(0), chosen.loc[got["doc_id"]].to_numpy(dtype=np.float64))
    voters.vectors = voters.embed(table)
    return voters


def score_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every whole text.

    Null texts count as empty. Without labelled texts every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.score(features(batch.column("text"))))],
                                             ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from training."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    docs = documents(spark, data_dir)
    voters = train_voters(docs, labels.where(~held_out(5, 0)))
    return score_quality(docs, voters).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
