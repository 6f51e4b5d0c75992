"""Exact duplicates through an extendible-hash index kept in shared files.

Every text has a 64-bit key. The directory maps the keys' leading bits to buckets: it starts with
one bucket and doubles whenever a bucket that holds too many keys can't be split otherwise. A bucket
is a key range, and one task owns it: there, texts that share a key form a chain, and a text joins an
entry of the chain only if their bytes are equal.

Texts whose key occurs once need no comparison and stay where they are. Of the others, every task that
reads documents sends each distinct text once, with the number of its copies, so that a text repeated
in a third of all rows doesn't fill a bucket. Texts are equal when identical after lower-casing A-Z;
a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import documents, fixed_table, id_and_text, key_filter, may_hold
from revmine.llm.text import slices, text_bytes
from revmine.session import materialize

DIRECTORY_BITS = 16
BUCKET_ENTRIES = 5_000
ENTRY = "bucket int, key long, chain int, text_sha256 string, keep_id long, group_size long"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _digests(batches: Iterator[pa.RecordBatch], key_bits: int):
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        data, bounds = _LOWER[data], offsets.tolist()
        digests = [hashlib.sha256(data[lo:hi]).digest() for lo, hi in zip(bounds, bounds[1:])]
        keys = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">i8").astype(np.int64)
        yield batch, data, bounds, digests, keys >> (64 - key_bits) << (64 - key_bits)


def _keys(key_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, digests, keys in _digests(batches, key_bits):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys), pa.array([d.hex() for d in digests])],
                ["doc_id", "key", "text_sha256"])
    return run


def _larger(one: int | None, other: int | None) -> int | None:
    return other if one is None or (other is not None and other > one) else one


def _repeated_texts(repeated, buckets, key_bits: int):
    """Each distinct text once per task, then the copies counted there: rows without content."""
    names = ["bucket", "key", "text_sha256", "content", "copies", "keep_id"]
    types = [pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64()]

    def rows(keys: list[int], digests: list[bytes], contents: list, copies: list[int], keep: list) -> pa.RecordBatch:
        owner = buckets.value[_prefix(np.array(keys, dtype=np.int64)) * len(buckets.value) >> DIRECTORY_BITS]
        columns = [owner, keys, [d.hex() for d in digests], contents, copies, keep]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[bytes, list] = {}
        for batch, data, bounds, digests, keys in _digests(batches, key_bits):
            ids, first = batch.column("doc_id"), []
            for i in np.flatnonzero(may_hold(repeated.value, keys >> (64 - key_bits))).tolist():
                if digests[i] not in tallies:
                    tallies[digests[i]] = [int(keys[i]), 0, None]
                    first.append(i)
                tally = tallies[digests[i]]
                tally[1], tally[2] = tally[1] + 1, _larger(tally[2], ids[i].as_py())
            yield rows(keys[first].tolist(), [digests[i] for i in first], [data[bounds[i]:bounds[i + 1]].tobytes() for i in first],
                       [0] * len(first), [None] * len(first))
        keys, copies, keep = zip(*tallies.values()) if tallies else ((), (), ())
        yield rows(list(keys), list(tallies), [None] * len(tallies), list(copies), list(keep))
    return run


def _chain_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of whole buckets, whose rows come by key, texts before counts."""
    names = [field.split()[0] for field in ENTRY.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    place, chain = None, []

    def entries(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(types)], names)

    def close() -> list[tuple]:
        return [(*place, n, digest, keep, copies) for n, (digest, _, keep, copies) in enumerate(chain, 1)]

    for batch in batches:
        done = []
        contents = batch.column("content")
        rows = zip(*(batch.column(c).to_pylist() for c in ("bucket", "key", "text_sha256", "copies", "keep_id")))
        for i, (bucket, key, digest, copies, keep) in enumerate(rows):
            if (bucket, key) != place:
                done += close()
                place, chain = (bucket, key), []
            if copies == 0:
                content = contents[i].as_py()
                if all(content != entry[1] for entry in chain):
                    chain.append([digest, content, None, 0])
            else:
                entry = next(entry for entry in chain if entry[0] == digest)
                entry[2], entry[3] = _larger(entry[2], keep), entry[3] + copies
        yield entries(done)
    yield entries(close())


def _prefix(key):
    """The leading bits of signed keys, as a number from 0; works on arrays."""
    return (key >> (64 - DIRECTORY_BITS)) + (1 << (DIRECTORY_BITS - 1))


def directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every prefix, given the entries under each of the ``2 ** d`` finest prefixes.

    The result has ``2 ** g`` items, ``g`` being the depth that the directory reached.
    """
    totals = np.concatenate(([0], np.cumsum(counts)))
    finest = int(len(counts)).bit_length() - 1
    buckets, depth, start = np.zeros(1, dtype=np.int32), 0, np.zeros(1, dtype=np.int64)
    local = np.zeros(1, dtype=np.int64)
    while True:
        width = len(counts) >> local
        full = (totals[start + width] - totals[start] > capacity) & (local < finest)
        if not full.any():
            return buckets
        if (local[full] == depth).any():
            buckets, depth = np.repeat(buckets, 2), depth + 1
        split = np.flatnonzero(full)
        upper = np.full(len(start), -1, dtype=np.int32)
        upper[split] = len(start) + np.arange(len(split))
        half = width[split] // 2
        place = np.arange(len(buckets)) * (len(counts) // len(buckets))
        old = buckets
        moves = (upper[old] >= 0) & (place >= start[old] + width[old] // 2)
        buckets = np.where(moves, upper[old], old).astype(np.int32)
        start = np.concatenate((start, start[split] + half))
        local[split] += 1
        local = np.concatenate((local, local[split]))


def build_index(docs: DataFrame, key_bits: int = 64, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """Index the texts of ``docs`` whose key occurs more than once.

    Returns each row's ``doc_id``, ``row`` (a number of its own), ``key`` and ``text_sha256``, and the
    index: ``bucket``, ``key``, ``chain`` (place among entries with the same key), ``text_sha256``,
    ``keep_id`` (largest doc_id with this text, null if none has one) and ``group_size``. ``key_bits``
    under 64 makes keys collide, which only tests need.
    """
    spark, texts = docs.sparkSession, id_and_text(docs)
    hashed = materialize(texts.mapInArrow(_keys(key_bits), "doc_id long, key long, text_sha256 string")
                         .withColumn("row", F.monotonically_increasing_id()), "keys")
    by_key = materialize(hashed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeated-keys")
    counts = fixed_table(by_key.groupBy((F.shiftright("key", 64 - DIRECTORY_BITS) + (1 << (DIRECTORY_BITS - 1))).cast("int").alias("slot")).count(), 1 << DIRECTORY_BITS)
    buckets = spark.sparkContext.broadcast(directory(counts, bucket_entries))
    repeated = spark.sparkContext.broadcast(key_filter(by_key.select(F.shiftright("key", 64 - key_bits).alias("key")), "key"))
    owned = (texts.mapInArrow(_repeated_texts(repeated, buckets, key_bits),
                              "bucket int, key long, text_sha256 string, content binary, copies long, keep_id long")
             .repartition("bucket").sortWithinPartitions("key", "copies"))
    return hashed, materialize(owned.mapInArrow(_chain_entries, ENTRY), "hash-index")


def exact_groups(docs: DataFrame, key_bits: int = 64, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the largest doc_id stays. If several rows share that doc_id, or none has one, the
    last of them in reading order stays. An empty table gives an empty result.
    """
    hashed, index = build_index(docs, key_bits, bucket_entries)
    address = ["key", "text_sha256"]
    groups = index.where("group_size > 1").select(*address, "keep_id", "group_size")
    best = (hashed.join(groups, address).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy(*address, "keep_id", "group_size").agg(F.max("row").alias("keep_row")))
    alone = F.col("group_size").isNull()
    return hashed.join(best, address, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document of the collection."""
    return exact_groups(documents(spark, data_dir))
