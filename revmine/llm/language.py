"""Language identification with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of its usual n-grams. The filters are stored bit-sliced:
one table row holds the same bit of all filters, so that combining an n-gram's few rows by
AND gives the mask of all languages that contain it. Masks have as many 64-bit words as the
languages need. A text's counts per language, corrected
for each filter's false positives, decide.

N-grams are four bytes of the lower-cased text (A-Z), with everything but letters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from revmine.llm.tables import documents
from revmine.llm.text import BLOCK_BYTES, mix, slices, text_bytes

GRAM = 4
TRAINING_DOCUMENTS = 20_000
GRAMS_PER_LANGUAGE = 20_000
TABLE_BITS = 19
HASHES = 2
LEAST_FIT = 0.25
RARER = 0.2  # an n-gram belongs to a language if at least this share of its highest frequency

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageFilters:
    """Languages by bit, their filters' table (by mask word, then row) and each filter's false-positive rate."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of all texts, and each text's offsets into them."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    spaced = np.full(len(data) + len(sizes) + 1, 32, dtype=np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = _LETTERS[data]
    bounds = offsets + np.arange(len(offsets))
    keep = np.ones(len(spaced), dtype=bool)
    keep[1:] = (spaced[1:] != 32) | (spaced[:-1] != 32)
    keep[bounds] = True
    bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
    codes = spaced[keep].astype(np.uint32)
    grams = np.zeros(max(len(codes) - GRAM + 1, 0), dtype=np.uint32)
    for i in range(GRAM):
        grams |= codes[i:i + len(grams)] << np.uint32(8 * i)
    start = np.arange(len(grams))
    inside = start + GRAM - 1 <= bounds[np.minimum(np.searchsorted(bounds, start, side="right"), len(bounds) - 1)]
    return grams[inside], np.concatenate(([0], np.cumsum(inside)))[np.minimum(bounds, len(grams))]


def _rows(grams: np.ndarray) -> list[np.ndarray]:
    mixed = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((mixed >> np.uint64(i * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
            for i in range(HASHES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most_bytes=BLOCK_BYTES):
        grams, bounds = _grams(batch.column("text"))
        names, which = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        pairs, counts = np.unique((np.repeat(which, np.diff(bounds)).astype(np.uint64) << np.uint64(32)) | grams,
                                  return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[(pairs >> np.uint64(32)).astype(np.int64)]), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)),
             pa.array(counts)], ["lang", "gram", "n"])


def train_filters(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
                  grams_per_language: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Learn the filters from ``text`` and non-null ``lang``.

    About ``training_documents`` texts per language are read, chosen by a hash of the text. Each
    language keeps its ``grams_per_language`` most frequent n-grams.
    """
    known = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1 << TABLE_BITS), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, training_documents / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = chosen.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = counts.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    usual = (rates.withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
             .where(F.col("rate") >= RARER * F.col("top"))
             .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
             .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas())
    languages = sorted(sizes)
    table = np.zeros((-(-len(languages) // 64), 1 << TABLE_BITS), dtype=np.uint64)
    for bit, name in enumerate(languages):
        for rows in _rows(usual.loc[usual["lang"] == name, "gram"].to_numpy(dtype=np.uint32)):
            table[bit // 64, rows] |= np.uint64(1 << bit % 64)
    filled = np.array([np.count_nonzero(table[b // 64] >> np.uint64(b % 64) & np.uint64(1)) for b in range(len(languages))]) / table.shape[1]
    return LanguageFilters(languages, table, filled ** HASHES)


def predict(filters: LanguageFilters, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and fit of each text of a string column."""
    names = np.array([*(filters.languages or ["und"]), "und"], dtype=object)
    grams, bounds = _grams(column)
    places = _rows(grams)
    size = np.diff(bounds)
    hits = np.zeros((len(size), max(len(filters.languages), 1)))
    for bit, wrong in enumerate(filters.false_rate):
        if bit % 64 == 0:
            masks = np.bitwise_and.reduce([filters.table[bit // 64][rows] for rows in places])
        found = np.concatenate(([0], np.cumsum((masks >> np.uint64(bit % 64)) & np.uint64(1), dtype=np.int64)))
        hits[:, bit] = np.maximum((np.diff(found[bounds]) - wrong * size) / (1 - wrong), 0)
    best, top, total = hits.argmax(axis=1), hits.max(axis=1), hits.sum(axis=1)
    letters = np.array([any(map(str.isalpha, t)) if t else False for t in column.to_pylist()], dtype=bool)
    best[~letters] = len(names) - 1
    score = np.where(letters & (total > 0), top / np.maximum(total, 1e-12), 0.0)
    return names[best], score, np.where(letters, np.minimum(top / np.maximum(size, 1), 1.0), 0.0)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred``, ``score``, ``fit``.

    ``score`` is the winner's share of all languages' counts, ``fit`` the share of the text's
    n-grams that the winner knows. Texts that are null or without a letter give ``und`` and 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=BLOCK_BYTES):
            names, score, fit = predict(model.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(fit)],
                                             ["doc_id", "lang_pred", "score", "fit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, fit double")


def keep_identified(docs: DataFrame, filters: LanguageFilters, least_fit: float = LEAST_FIT) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in one of the filters' languages.

    Null texts, texts without a letter and those of whose n-grams no language knows
    ``least_fit`` go. Without any labelled text to learn from, only the former two go.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=BLOCK_BYTES):
            names, _, fit = predict(model.value, batch.column("text"))
            known = fit >= least_fit if model.value.languages else True
            yield batch.filter(pa.array((names != "und") & known))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = documents(spark, data_dir)
    filters = train_filters(docs.where(~held_out(5, 0)))
    return identify(docs, filters).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "fit")
