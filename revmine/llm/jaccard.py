"""Near-duplicate texts: an exact Jaccard join over word n-grams.

Two texts link when the sets of their distinct five-word shingles have a Jaccard
similarity of at least 0.75. The join follows prefix filtering:

* shingles are ordered from rare to frequent, by counts over the whole corpus
  kept in a table of fixed size, so that passages many texts share come last;
* texts that link must share one of their first ``n - ceil(0.75 n) + 1`` shingles;
* lengths, the position of the shared shingle and the spread of hash values
  (a suffix filter) bound the possible overlap before sets are compared.

Texts with equal sets take part once. In each group of candidates, members are
compared with a few leaders first; what is then connected needs no further pairs, and
all remaining pairs across components are verified. A large group of near copies
therefore costs a few comparisons per member, and no link between components is lost.

Null or wordless texts have an empty set and link with nothing. Texts shorter than
five words have one shingle, their whole word sequence. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import components, documents, fixed_table, id_and_text, key_filter, may_hold
from revmine.llm.text import BLOCK_BYTES, mix, run_hashes, slices, text_bytes, word_hashes
from revmine.session import discard, freed_after, materialize

SHINGLE_WORDS = 5
SLOT_BITS = 18
LEADERS = 8
SET_PARTS = 2  # whole sets are larger than their texts: so many parts of them are written and moved one after another


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Per slice: the texts' sorted shingle sets and a 64-bit key of each set (0: empty)."""
    for batch in slices(batches, most_bytes=BLOCK_BYTES):
        hashes, _, bounds = word_hashes(*text_bytes(batch.column("text")))
        sets, keys = [], np.zeros(batch.num_rows, dtype=np.int64)
        for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            found = run_hashes(hashes[lo:hi], min(SHINGLE_WORDS, hi - lo)) if hi > lo else hashes[:0]
            if 0 < hi - lo < SHINGLE_WORDS:
                found = mix(found + np.uint64(hi - lo))
            found = np.unique(found)
            sets.append(found)
            if len(found):
                with np.errstate(over="ignore"):
                    key = mix(found + np.uint64(len(found))).sum(dtype=np.uint64)
                keys[i] = int(key.view(np.int64)) or 1
        yield batch, sets, keys


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, seen = np.zeros(1 << SLOT_BITS, dtype=np.int64), {0}
    for _, sets, keys in _sets(batches):
        new = [s for s, k in zip(sets, keys.tolist()) if not (k in seen or seen.add(k))]
        if new:
            counts += np.bincount((np.concatenate(new) >> np.uint64(64 - SLOT_BITS)).astype(np.int64),
                                  minlength=len(counts))
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts[slot])], ["slot", "n"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets, keys in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys)], ["doc_id", "n", "key"])


def _prefixes(frequency):
    """The first shingles of every set that the task has not seen yet, from rare to frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = frequency.value, {0}
        for _, sets, keys in _sets(batches):
            new = [(s, k) for s, k in zip(sets, keys.tolist()) if not (k in seen or seen.add(k))]
            firsts = []
            for found, _ in new:
                often = table[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                firsts.append(found[np.argsort(often, kind="stable")[:len(found) - (3 * len(found) + 3) // 4 + 1]])
            sizes = [len(f) for f in firsts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array([k for _, k in new], np.int64), sizes)),
                 pa.array(np.repeat(np.array([len(s) for s, _ in new], np.int32), sizes)),
                 pa.array(np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in sizes)])),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *firsts]).view(np.int64))],
                ["key", "n", "place", "shingle"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (shingle, n, key), keep those that may link with another.

    The next smaller set must be large enough, or the next larger one small enough for what
    this set has left after the shared shingle.
    """
    kept: pa.RecordBatch | None = None  # the last row, undecided
    below = False  # whether a smaller set is close enough to it
    for batch in batches:
        if not batch.num_rows:
            continue
        if kept is not None:
            batch = pa.concat_batches([kept, batch])
        shingle, key = (batch.column(c).to_numpy() for c in ("shingle", "key"))
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])))
        batch = batch.filter(pa.array(new))
        shingle, n, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("shingle", "n", "place"))
        same = shingle[1:] == shingle[:-1]
        lower = np.concatenate(([below], same & (4 * n[:-1] >= 3 * n[1:])))
        upper = same & (3 * n[1:] <= 4 * n[:-1] - 7 * place[:-1])
        kept, below = batch.slice(batch.num_rows - 1), bool(lower[-1])
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(lower[:-1] | upper))
    if kept is not None and below:
        yield kept


def _cells(found: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each of about ``n / 2`` equal ranges."""
    bits = max(int(len(found)).bit_length() - 2, 0)
    return np.bincount((found >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), minlength=1 << bits).astype(np.uint16)


def _wanted_sets(wanted, whole: bool):
    """The sets of the documents that may be wanted, whole or as counts by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, keys in _sets(batches):
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            at = np.flatnonzero(may_hold(wanted.value, ids) & (keys != 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at]), pa.array([len(sets[i]) for i in at], pa.int32()),
                 pa.array([(sets[i] if whole else _cells(sets[i])).tobytes() for i in at], pa.binary())], ["key", "n", "body"])
    return run


def _common(x: np.ndarray, y: np.ndarray) -> int:
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int(np.count_nonzero(y[at] == x))


def _common_at_most(x: np.ndarray, y: np.ndarray) -> int:
    """Suffix filter: equal hashes fall into equal cells, so no more can be common than these allow."""
    size = min(len(x), len(y))
    x, y = (v.reshape(size, -1).sum(axis=1) for v in (x, y))
    return int(np.minimum(x, y).sum())


def _similar(whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, common = (np.uint64, _common) if whole else (np.uint16, _common_at_most)
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            shared = [common(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind))
                      for x, y in zip(batch.column("body_a"), batch.column("body_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(175 * np.array(shared, np.int64) >= 75 * total, pa.bool_()))
    return run


def _narrow(pairs: DataFrame, texts: DataFrame, profiles: DataFrame, whole: bool) -> DataFrame:
    """Keep the (a, b) pairs of keys whose sets are, or by their cells may be, similar enough."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    first = profiles.join(keys, "key").groupBy("key").agg(F.coalesce(F.min("doc_id"), F.lit(0)).alias("doc_id"))
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(first, "doc_id"))
    sets = materialize(texts.mapInArrow(_wanted_sets(wanted, whole), "key long, n int, body binary"), "sets")
    one, other = (sets.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("body").alias(f"body_{c}")) for c in "ab")
    similar = materialize(pairs.join(one, "a").join(other, "b").mapInArrow(_similar(whole), "a long, b long"), "pairs")
    discard(sets)
    return similar


def _verify(pairs: DataFrame, texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs whose sets really are similar enough, each checked once."""
    pairs = materialize(pairs.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct(), "pairs")
    near = _narrow(pairs, texts, profiles, whole=False)
    discard(pairs)
    parts = [_narrow(near.where(F.pmod(F.xxhash64("a"), F.lit(SET_PARTS)) == part), texts, profiles, whole=True)
             for part in range(SET_PARTS)]
    return reduce(DataFrame.union, parts)


def _possible(x: str, y: str) -> str:
    """Length and positional filter between two rows that share a shingle."""
    return (f"4 * least({x}.n, {y}.n) >= 3 * greatest({x}.n, {y}.n) and "
            f"7 * (1 + least({x}.n - {x}.place - 1, {y}.n - {y}.place - 1)) >= 3 * ({x}.n + {y}.n)")


def similar_texts(docs: DataFrame) -> DataFrame:
    """Near-duplicate classes of all texts.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included.
    Repeated and null texts are allowed; an empty table gives an empty result.
    """
    spark, texts = docs.sparkSession, id_and_text(docs)
    counts = texts.mapInArrow(_count_slots, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequency = spark.sparkContext.broadcast(fixed_table(counts, 1 << SLOT_BITS))
    profiles = materialize(texts.mapInArrow(_profiles, "doc_id long, n long, key long"), "profiles")
    rows = (texts.mapInArrow(_prefixes(frequency), "key long, n int, place int, shingle long")
            .repartition("shingle").sortWithinPartitions("shingle", "n", "key"))
    with freed_after(spark):
        shared = materialize(rows.mapInArrow(_shared, rows.schema), "shared")

        size_class = F.floor(F.log("n") / F.log(F.lit(4 / 3)))
        ranked = shared.withColumn("class", size_class)
        leaders = ranked.groupBy("shingle", "class").agg(F.array(*[
            F.min_by(F.struct("key", "n", "place"), F.xxhash64("key", F.lit(i))) for i in range(LEADERS)]).alias("leaders"))
        pairs = (ranked.join(leaders, ["shingle", "class"])
                 .select(F.struct("key", "n", "place").alias("x"), F.explode("leaders").alias("y"))
                 .where("x.key <> y.key and " + _possible("x", "y")))
        links = _verify(pairs, texts, profiles)
        labels = components(links)

        open_rows = shared.join(labels, shared["key"] == labels["node"], "left").select(
            "shingle", "key", "n", "place", F.coalesce("root", "key").alias("root"))
        mixed = open_rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        rest = open_rows.join(mixed.select("shingle"), "shingle")
        pairs = (rest.alias("x").join(rest.alias("y"), "shingle").where("x.root < y.root and " + _possible("x", "y"))
                 .select(F.struct("x.key").alias("x"), F.struct("y.key").alias("y")))
        labels = components(links.union(_verify(pairs, texts, profiles)))
        discard(shared)

    classes = profiles.join(labels, profiles["key"] == labels["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("key") != 0, F.coalesce("root", "key")).alias("class"))
    lowest = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    return classes.join(lowest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the collection."""
    return similar_texts(documents(spark, data_dir))
